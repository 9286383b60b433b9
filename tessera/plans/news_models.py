"""Fake-news classification: five classifiers on TF-IDF of title and text, subject and year."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, IDF, OneHotEncoder, StopWordsRemover, StringIndexer, Tokenizer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import key_uniform
from tessera.functions.parsing import strip
from tessera.operators import evaluation as ev
from tessera.operators import models as md
from tessera.plans.news import news, recovered_year
from tessera.session import model_folder, work_root

NEWS_MODELS = ["linear_svc", "logistic_regression", "naive_bayes", "decision_tree", "random_forest"]
VOCAB = 1000
SEED = 42


def labelled_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed labelled on its own (fake = 1, true = 0) and then stacked, blank articles dropped."""
    src = news(spark, data_dir)
    fake = src.where(F.col("feed") == "fake").withColumn("label", F.lit(1.0))
    true = src.where(F.col("feed") == "true").withColumn("label", F.lit(0.0))
    both = fake.unionByName(true)
    both = both.where(~(strip("title") == "") & ~(strip("text") == ""))
    return both.select(
        "article_id", "title", "text", "subject", "label",
        F.coalesce(recovered_year().cast("string"), F.lit("none")).alias("year"),
        F.when(key_uniform(SEED, "article_id") < 0.8, "train").otherwise("test").alias("split"),
    )


def news_pipeline(model: str) -> Pipeline:
    """The feature stages followed by one classifier."""
    return Pipeline(stages=news_features().getStages() + [md.classifier(model)])


def news_features() -> Pipeline:
    """TF-IDF (vocabulary of 1,000 per column) of title and text, and one-hot subject and year.

    The year is indexed as a category (a missing year is its own level), so it
    takes one slot per year seen rather than one per possible number.
    """
    stages = []
    for c in ("title", "text"):
        stages += [
            Tokenizer(inputCol=c, outputCol=f"{c}_tok"),
            StopWordsRemover(inputCol=f"{c}_tok", outputCol=f"{c}_stp"),
            CountVectorizer(inputCol=f"{c}_stp", outputCol=f"{c}_cvt", vocabSize=VOCAB),
            IDF(inputCol=f"{c}_cvt", outputCol=f"{c}_idf"),
        ]
    stages += [
        StringIndexer(inputCols=["subject", "year"], outputCols=["idx_subject", "idx_year"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["idx_subject", "idx_year"], outputCols=["oh_subject", "oh_year"], handleInvalid="keep"),
        VectorAssembler(inputCols=["title_idf", "text_idf", "oh_subject", "oh_year"], outputCol="features"),
    ]
    return Pipeline(stages=stages)


def fake_news_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare five classifiers on held-out articles: accuracy and F1 of the fake class.

    Vocabulary and IDF weights are fitted on training rows only; every fitted
    pipeline is saved under ``out_dir``.
    """
    work_root(spark)
    ex = labelled_articles(spark, data_dir).checkpoint()
    train, test = ex.where("split = 'train'"), ex.where("split = 'test'")
    n_train, n_test = train.count(), test.count()
    root = out_dir or model_folder(spark, "fake_news")
    features, (train_f, test_f) = md.fit_features_once(news_features(), train, test)
    rows = []
    for name in NEWS_MODELS:
        clf = md.classifier(name).fit(train_f)
        md.with_classifier(features, clf).write().save(f"{root}/{name}")
        m = ev.binary_metrics(clf.transform(test_f), "label", "prediction", positive=1.0).first()
        rows.append((name, n_train, n_test, float(m.accuracy) if m.accuracy is not None else None,
                     float(m.f1) if m.f1 is not None else None))
    return spark.createDataFrame(rows, "model string, n_train bigint, n_test bigint, accuracy double, f1_fake double")
