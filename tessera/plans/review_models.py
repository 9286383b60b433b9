"""Review models: rating factorisation (ALS) with recommendations, and text classifiers with rebalancing."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, IDF, StopWordsRemover, StringIndexer, Tokenizer
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import key_uniform
from tessera.functions.parsing import strip
from tessera.operators import evaluation as ev
from tessera.operators import models as md
from tessera.operators.quality import oversample_minority
from tessera.operators.relational import index_rows, ordered_positions, top_k_per_group
from tessera.plans.reviews import unique_reviews
from tessera.session import SavedTables, data_name, latest_model_folder, mark_saved, model_folder, work_root

SEED = 42

ALL_TERMS = (1 << 31) - 1  # vocabularies keep every term of the training rows


# --------------------------------------------------------------------------- integer ids

def dense_ids(keys: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Consecutive integer ids 0..n-1 for the distinct values of ``key_col``, computed in parallel.

    The distinct values are saved to the checkpoint folder and numbered per
    partition with offsets (``operators.relational.index_rows``), so no index
    is built on the driver and every later use sees the same numbering.
    """
    work_root(keys.sparkSession)
    distinct = keys.select(key_col).where(F.col(key_col).isNotNull()).distinct().checkpoint()
    ids = index_rows(distinct, id_col, 0)
    top = ids.agg(F.max(id_col)).first()[0]
    if top is not None and top >= 2**31:
        raise ValueError(f"{key_col} has more values than integer ids")
    return ids.select(key_col, F.col(id_col).cast("int").alias(id_col)).checkpoint()


# --------------------------------------------------------------------------- ratings and ALS

def rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per (reviewer, product): the mean stars of its reviews, with a key-hash split."""
    r = unique_reviews(spark, data_dir, "reviewer_id", "asin", "overall")
    pairs = r.groupBy("reviewer_id", "asin").agg(F.avg("overall").alias("rating"))
    u = key_uniform(SEED, F.concat(F.col("reviewer_id"), F.lit("|"), F.col("asin")))
    return pairs.withColumn("split", F.when(u < 0.8, "train").otherwise("test"))


class RatingModel:
    """Fitted ALS model with the id tables that translate codes to integer ids and back, and its rating pairs."""

    def __init__(self, model: ALSModel, users: DataFrame, items: DataFrame, pairs: DataFrame):
        self.model, self.users, self.items, self.pairs = model, users, items, pairs

    def encode(self, df: DataFrame) -> DataFrame:
        return df.join(self.users, "reviewer_id").join(self.items, "asin")

    def decode(self, recommended: DataFrame) -> DataFrame:
        """Rows (reviewer_id, rank, asin, score) from ALS recommendations, which are arrays per integer id."""
        flat = recommended.select("user", F.posexplode("recommendations").alias("pos", "r"))
        flat = flat.select("user", (F.col("pos") + 1).alias("rank"), F.col("r.item").alias("item"), F.col("r.rating").cast("double").alias("score"))
        return flat.join(self.users, "user").join(self.items, "item").select("reviewer_id", F.col("rank").cast("int"), "asin", "score")


def fit_ratings(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> RatingModel:
    """Explicit ALS (rank 25, 10 iterations, reg 0.09, non-negative, seed 42) on the training pairs.

    Codes map to integer ids through distributed id tables (no driver-side
    index); ids come from the training pairs only, so test pairs with an unseen
    reviewer or product drop out of the join as cold starts. The model is saved
    with its id tables and pairs as a new version for this data.
    """
    work_root(spark)
    root = model_dir or model_folder(spark, data_name("review_als", data_dir))
    rating_pairs(spark, data_dir).write.parquet(f"{root}/pairs")
    train = spark.read.parquet(f"{root}/pairs").where("split = 'train'")
    dense_ids(train, "reviewer_id", "user").write.parquet(f"{root}/users")
    dense_ids(train, "asin", "item").write.parquet(f"{root}/items")
    enc = train.join(spark.read.parquet(f"{root}/users"), "reviewer_id").join(spark.read.parquet(f"{root}/items"), "asin")
    als = ALS(
        rank=25, maxIter=10, regParam=0.09, nonnegative=True, seed=SEED, coldStartStrategy="drop",
        userCol="user", itemCol="item", ratingCol="rating", implicitPrefs=False,
    )
    als.fit(enc).write().save(f"{root}/als")
    mark_saved(spark, root)
    return load_ratings(spark, root)


def load_ratings(spark: SparkSession, root: str) -> RatingModel:
    return RatingModel(ALSModel.load(f"{root}/als"), *(spark.read.parquet(f"{root}/{part}") for part in ("users", "items", "pairs")))


def saved_ratings(spark: SparkSession, data_dir: str) -> RatingModel:
    """The latest rating model saved for this data; it is fitted only when there is none."""
    root = latest_model_folder(spark, data_name("review_als", data_dir))
    return load_ratings(spark, root) if root else fit_ratings(spark, data_dir)


def review_rating_recommender(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the rating model; report train and test pairs, cold-start losses and held-out RMSE."""
    rm = fit_ratings(spark, data_dir, model_dir)
    test = rm.pairs.where("split = 'test'")
    n_train = rm.pairs.where("split = 'train'").count()
    n_test = test.count()
    scored = rm.model.transform(rm.encode(test))
    s = scored.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)).alias("rmse")).first()
    return spark.createDataFrame(
        [(n_train, n_test, n_test - s.n, s.n, float(s.rmse) if s.n else None)],
        "n_train bigint, n_test bigint, n_cold bigint, n_scored bigint, rmse double",
    )


def review_top_recommendations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` products for every training reviewer, in original codes, already-rated ones included."""
    rm = saved_ratings(spark, data_dir)
    return rm.decode(rm.model.recommendForAllUsers(min(k, rm.items.count())))


def review_rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every training product for the reviewer with the most training pairs, best first."""
    rm = saved_ratings(spark, data_dir)
    train = rm.pairs.where("split = 'train'")
    top = train.groupBy("reviewer_id").count().orderBy(F.col("count").desc(), F.col("reviewer_id").asc()).first()
    user = rm.users.where(F.col("reviewer_id") == top.reviewer_id).first().user
    cands = rm.items.withColumn("user", F.lit(user))
    scored = rm.model.transform(cands).select("asin", F.col("prediction").cast("double").alias("score"))
    order = [F.col("score").desc(), F.col("asin").asc()]
    ranked = ordered_positions(scored, order, "rank", start=1)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "asin", "score")


POPULAR_QUALITY_CHECK = """
WITH r AS (SELECT DISTINCT review_id, reviewer_id, asin, overall FROM reviews),
p AS (SELECT reviewer_id, asin, avg(overall) AS rating,
             ('0x' || substr(md5('42:' || reviewer_id || '|' || asin), 1, 8))::BIGINT / 4294967296.0 < 0.8 AS train
      FROM r GROUP BY reviewer_id, asin),
t AS (SELECT * FROM p WHERE train),
v AS (SELECT reviewer_id, asin FROM p WHERE NOT train AND rating >= 4
      AND reviewer_id IN (SELECT reviewer_id FROM t) AND asin IN (SELECT asin FROM t)),
n AS (SELECT asin, count(*) AS pairs FROM t GROUP BY asin),
c AS (SELECT u.reviewer_id, n.asin, row_number() OVER (PARTITION BY u.reviewer_id ORDER BY n.pairs DESC, n.asin) AS place
      FROM (SELECT DISTINCT reviewer_id FROM v) u, n
      WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.reviewer_id = u.reviewer_id AND t.asin = n.asin)),
h AS (SELECT count(*) AS hits FROM v JOIN c USING (reviewer_id, asin) WHERE place <= 10)
SELECT 'popular' AS method, (SELECT count(DISTINCT reviewer_id) FROM v) AS reviewers, (SELECT count(*) FROM v) AS relevant,
       hits, hits / nullif((SELECT count(*) FROM v), 0) AS recall
FROM h
"""


def unseen_by_model(rm: RatingModel, wanted: DataFrame, k: int) -> DataFrame:
    """(reviewer_id, asin) of the ``k`` best predictions that are no training pairs of the reviewer.

    ``wanted`` has reviewer_id and known, the number of their training pairs. Asking for k + known
    products leaves k new ones. Reviewers are asked about in groups whose ``known`` is alike, so that
    one very active reviewer doesn't lengthen the lists of all.
    """
    groups = wanted.withColumn("group", F.ceil(F.log2(F.col("known") + 1)).cast("int")).join(rm.users, "reviewer_id")
    n_items, found = rm.items.count(), None
    for group, most in sorted(groups.groupBy("group").agg(F.max("known")).collect()):
        asked = groups.where(F.col("group") == group).select("user")
        some = rm.decode(rm.model.recommendForUserSubset(asked, min(k + most, n_items)))
        found = some if found is None else found.union(some)
    train = rm.pairs.where("split = 'train'")
    new = found.join(train, ["reviewer_id", "asin"], "left_anti")
    return top_k_per_group(new, ["reviewer_id"], [F.desc("score"), F.asc("asin")], k).select("reviewer_id", "asin")


def unseen_popular(rm: RatingModel, wanted: DataFrame, k: int) -> DataFrame:
    """The same by the number of training pairs: a reviewer's list ends within the k + known most popular products."""
    train = rm.pairs.where("split = 'train'")
    popular = train.groupBy("asin").agg(F.count(F.lit(1)).alias("pairs"))
    popular = ordered_positions(popular, [F.desc("pairs"), F.asc("asin")], "place").select("asin", "place")
    places = wanted.select("reviewer_id", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("known") + k)).alias("place"))
    new = places.join(popular, "place").join(train, ["reviewer_id", "asin"], "left_anti")
    return top_k_per_group(new, ["reviewer_id"], [F.asc("place")], k).select("reviewer_id", "asin")


def recommendation_quality(spark: SparkSession, data_dir: str, k: int = 10, liked: float = 4) -> DataFrame:
    """Share of the products that reviewers went on to like among ``k`` recommendations, by method.

    The saved rating model ('model') is compared with a list of the most reviewed products ('popular').
    Both recommend only products that the reviewer has no training pair with.
    """
    rm, tables = saved_ratings(spark, data_dir), SavedTables(spark, "recommendation_quality")
    known = rm.pairs.where("split = 'train'").groupBy("reviewer_id").agg(F.count(F.lit(1)).alias("known"))
    relevant = rm.pairs.where((F.col("split") == "test") & (F.col("rating") >= liked)).select("reviewer_id", "asin")
    relevant = tables.save(relevant.join(rm.items, "asin", "left_semi").join(known, "reviewer_id"))
    wanted = relevant.select("reviewer_id", "known").distinct()
    n, reviewers, rows = relevant.count(), wanted.count(), []
    for method, recommend in (("model", unseen_by_model), ("popular", unseen_popular)):
        hits = recommend(rm, wanted, k).join(relevant, ["reviewer_id", "asin"], "left_semi").count() if n else 0
        rows.append((method, reviewers, n, hits, hits / n if n else None))
    tables.release(relevant)
    return spark.createDataFrame(rows, "method string, reviewers bigint, relevant bigint, hits bigint, recall double")


# --------------------------------------------------------------------------- text classifiers

TEXT_MODELS = ["logistic_regression", "naive_bayes", "decision_tree", "random_forest"]


def text_stages(text_col: str = "review_text") -> list:
    """White-space tokens (lower-cased), English stop words removed, counts, IDF."""
    return [
        Tokenizer(inputCol=text_col, outputCol="tokens"),
        StopWordsRemover(inputCol="tokens", outputCol="words"),
        CountVectorizer(inputCol="words", outputCol="counts", vocabSize=ALL_TERMS),
        IDF(inputCol="counts", outputCol="features"),
    ]


def _text_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    r = unique_reviews(spark, data_dir, "review_text", "recommended", "overall")
    r = r.where(F.col("review_text").isNotNull() & (strip("review_text") != ""))
    return r.withColumn("split", F.when(key_uniform(SEED, "review_id") < 0.8, "train").otherwise("test"))


def review_recommend_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict the recommend flag from review text with four classifiers; training rows rebalanced.

    Vocabulary and IDF are fitted on the (rebalanced) training rows only. The
    pipeline with the best weighted F1 is saved.
    """
    work_root(spark)
    r = _text_reviews(spark, data_dir).withColumn("label", F.col("recommended").cast("double")).checkpoint()
    train = oversample_minority(r.where("split = 'train'"), "recommended", "copy", prefer_major=0).checkpoint()
    test = r.where("split = 'test'")
    n_train, n_test = train.count(), test.count()
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    features, (train_f, test_f) = md.fit_features_once(Pipeline(stages=text_stages()), train, test)
    rows, best = [], None
    for name in TEXT_MODELS:
        model = md.with_classifier(features, md.classifier(name).fit(train_f))
        scored = model.stages[-1].transform(test_f)
        acc = evaluator.setMetricName("accuracy").evaluate(scored)
        f1 = evaluator.setMetricName("f1").evaluate(scored)
        rows.append((name, n_train, n_test, float(acc), float(f1)))
        if best is None or f1 > best[0]:
            best = (f1, model)
    root = out_dir or model_folder(spark, "review_recommend")
    best[1].write().save(f"{root}/best")
    return spark.createDataFrame(rows, "model string, n_train bigint, n_test bigint, accuracy double, weighted_f1 double")


def star_class(overall: F.Column) -> F.Column:
    return F.when(overall >= 4, "like").when(overall <= 2, "not_like").otherwise("neutral")


def review_star_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify reviews as like / neutral / not_like from text (multinomial logistic regression).

    Each class other than the largest is repeated floor(largest / its size)
    times in training. One row per true class on the test rows.
    """
    work_root(spark)
    r = _text_reviews(spark, data_dir).withColumn("class", star_class(F.col("overall"))).checkpoint()
    train = oversample_minority(r.where("split = 'train'"), "class", "copy", prefer_major="like").checkpoint()
    test = r.where("split = 'test'")
    labels = StringIndexer(inputCol="class", outputCol="label", handleInvalid="keep")
    model = Pipeline(stages=[labels] + text_stages() + [md.classifier("logistic_regression")]).fit(train)
    root = out_dir or model_folder(spark, "review_stars")
    model.write().save(root)
    names = model.stages[0].labels
    scored = model.transform(test).withColumn(
        "predicted_class", F.element_at(F.array(*[F.lit(n) for n in names]), F.col("prediction").cast("int") + 1)
    )
    per = ev.per_class_quality(scored, "class", "predicted_class")
    return per.select(F.col("c").alias("class"), "n", "precision", "recall")

