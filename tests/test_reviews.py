import re

import pytest
from conftest import DATA_ROOT
from oracle import duck_rows, same_rows
from pyspark.ml.feature import RegexTokenizer, Tokenizer
from pyspark.sql import functions as F

from tessera.plans import reviews as rv

DIRS = [f"{DATA_ROOT}/sf0.01", f"{DATA_ROOT}/odd"]

CASES = [
    (rv.product_review_stats, rv.PRODUCT_REVIEW_STATS_CHECK),
    (rv.rating_sparsity, rv.RATING_SPARSITY_CHECK),
    (rv.repeated_ratings, rv.REPEATED_RATINGS_CHECK),
    (rv.reviewer_rating_lists, rv.REVIEWER_RATING_LISTS_CHECK),
    (rv.class_oversample, rv.CLASS_OVERSAMPLE_CHECK),
    (rv.reviewer_name_parts, rv.REVIEWER_NAME_PARTS_CHECK),
    (rv.review_text_tokens, rv.REVIEW_TEXT_TOKENS_CHECK),
    (rv.review_bigram_counts, rv.REVIEW_BIGRAM_COUNTS_CHECK),
    (rv.review_vocabulary, rv.REVIEW_VOCABULARY_CHECK),
    (rv.review_tf_idf, rv.REVIEW_TF_IDF_CHECK),
    (rv.review_top_terms_by_class, rv.REVIEW_TOP_TERMS_BY_CLASS_CHECK),
    (rv.review_star_confusion, rv.REVIEW_STAR_CONFUSION_CHECK),
    (rv.review_star_binary_metrics, rv.REVIEW_STAR_BINARY_METRICS_CHECK),
    (rv.review_score_auc, rv.REVIEW_SCORE_AUC_CHECK),
    (rv.review_stars_multiclass_metrics, rv.REVIEW_STARS_MULTICLASS_METRICS_CHECK),
    (rv.review_sql_report, rv.REVIEW_SQL_REPORT_CHECK),
]


@pytest.mark.parametrize("data_dir", DIRS, ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, data_dir):
    same_rows(job(spark, data_dir), data_dir, sql)


def test_token_counts_equal_spark_tokenizers(spark, sf001):
    r = rv.unique_reviews(spark, sf001, "review_text").where(F.col("review_text").isNotNull())
    ws = Tokenizer(inputCol="review_text", outputCol="w").transform(r)
    wd = RegexTokenizer(inputCol="review_text", outputCol="v", pattern="\\W").transform(ws)
    want = {x.review_id: (len(x.w), len(x.v)) for x in wd.collect()}
    got = {x.review_id: (x.n_ws, x.n_word) for x in rv.review_text_tokens(spark, sf001).collect() if x.n_ws is not None}
    assert got == want


def test_approx_distinct_within_tolerance(spark, sf001):
    got = {r.asin: r for r in rv.approx_distinct_reviewers(spark, sf001).collect()}
    _, exact = duck_rows(sf001, "SELECT asin, count(*), count(DISTINCT reviewer_id) FROM reviews GROUP BY asin")
    assert len(got) == len(exact)
    for asin, n, d in exact:
        assert got[asin].reviews == n
        est = got[asin].est_reviewers
        assert abs(est - d) <= (1 if d < 10 else 0.1 * d)


def test_hashed_counts_sum_to_token_counts(spark, sf001):
    h = rv.review_hashed_term_counts(spark, sf001).groupBy("review_id").agg(F.sum("count").alias("s"))
    t = rv.review_terms(spark, sf001).groupBy("review_id").agg(F.sum("tf").alias("s"))
    assert sorted(h.collect()) == sorted(t.collect())


def test_idf_weighting_reused_on_new_text(spark, sf001, tmp_path):
    out = str(tmp_path / "idf")
    rv.review_tf_idf(spark, sf001, out).count()
    weights = spark.read.parquet(out)
    # Made-up review text for the test.
    new = spark.createDataFrame([(1, "fabric", 2), (1, "zzzunseen", 1)], "review_id bigint, term string, tf int")
    rows = {r.term: r for r in rv.apply_idf(new, weights).collect()}
    assert rows["zzzunseen"].df == 0 and rows["zzzunseen"].weight > 0


def test_bigrams_are_shuffled_only_after_they_are_counted(spark, tmp_path):
    # Made-up reviews: copies, one id with two texts, reviews without an id, and texts too short for a pair.
    texts = [(1, "red hat, red HAT"), (1, "red hat, red HAT"), (2, "red hat"), (2, "a red hat"), (None, "red hat"), (None, "hat red hat")]
    texts += [(3, "red"), (4, ""), (5, None)]
    spark.createDataFrame(texts, "review_id bigint, review_text string").write.parquet(f"{tmp_path}/reviews.parquet")
    found = rv.review_bigram_counts(spark, str(tmp_path), min_count=2)
    assert sorted(map(tuple, found.collect())) == [("hat red", 2, 2), ("red hat", 6, 3)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert {re.sub(r"#\w+", "", keys) for keys in dealt if "bigram" in keys} == {"bigram"}
