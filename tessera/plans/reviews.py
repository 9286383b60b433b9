"""Product-review jobs: rating statistics, text features, stand-in prediction metrics, SQL report.

Every job keeps each ``review_id`` once (copies are identical rows). Text jobs
tokenise with JVM expressions and aggregate in two levels, within a review and then by
term, so the terms of a hot product or a very long review never meet in one
task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import text as tx
from tessera.operators import evaluation as ev
from tessera.operators import quality as q
from tessera.operators.relational import top_k_per_group
from tessera.operators.set_similarity import most_similar
from tessera.session import path_exists, run_folder, session_time_zone, work_root
from tessera.sources.files import scan_json, sink_json
from tessera.sources.tables import SCHEMAS, load


def unique_reviews(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    keep = ["review_id"] + [c for c in cols if c != "review_id"]
    # Rows sharing a review_id are whole copies: DISTINCT over the kept columns is exact and hash-based.
    return load(spark, data_dir, "reviews").select(*keep).distinct()


def _duck_tokens(col: str) -> str:
    return f"list_filter(regexp_split_to_array(lower({col}), '[^\\p{{L}}\\p{{N}}]+'), lambda x: x <> '')"


# --------------------------------------------------------------------------- rating statistics

PRODUCT_REVIEW_STATS_CHECK = """
WITH r AS (SELECT DISTINCT review_id, asin, overall, helpful_votes FROM reviews)
SELECT asin, count(*) AS reviews, avg(overall) AS mean_stars, stddev_samp(overall) AS sd_stars,
       min(overall) AS min_stars, max(overall) AS max_stars, sum(helpful_votes)::BIGINT AS helpful
FROM r GROUP BY asin
"""


def product_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: reviews, star mean, sample sd, min, max and helpful votes."""
    return unique_reviews(spark, data_dir, "asin", "overall", "helpful_votes").groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("overall").alias("mean_stars"),
        F.stddev_samp("overall").alias("sd_stars"),
        F.min("overall").alias("min_stars"),
        F.max("overall").alias("max_stars"),
        F.sum("helpful_votes").cast("bigint").alias("helpful"),
    )


RATING_SPARSITY_CHECK = """
SELECT count(DISTINCT review_id) AS reviews, count(DISTINCT reviewer_id) AS reviewers,
       count(DISTINCT asin) AS products, count(DISTINCT (reviewer_id, asin)) AS pairs,
       1 - count(DISTINCT (reviewer_id, asin)) / (count(DISTINCT reviewer_id) * count(DISTINCT asin)) AS sparsity
FROM reviews
"""


def rating_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and sparsity of the reviewer-by-product rating matrix.

    Pairs are counted by grouping on (reviewer, product) once; reviewers and
    products are then counted from that pair table, which is far smaller than
    the reviews.
    """
    r = load(spark, data_dir, "reviews").select("review_id", "reviewer_id", "asin")
    pairs = r.groupBy("reviewer_id", "asin").agg(F.count(F.lit(1)).alias("_n"))
    work_root(spark)
    pairs = pairs.checkpoint()
    n_pairs = pairs.count()
    n_reviewers = pairs.select("reviewer_id").distinct().count()
    n_products = pairs.select("asin").distinct().count()
    n_reviews = r.select("review_id").distinct().count()
    denom = n_reviewers * n_products
    return spark.createDataFrame(
        [(n_reviews, n_reviewers, n_products, n_pairs, (1 - n_pairs / denom) if denom else None)],
        "reviews bigint, reviewers bigint, products bigint, pairs bigint, sparsity double",
    )


REPEATED_RATINGS_CHECK = """
WITH r AS (SELECT DISTINCT review_id, reviewer_id, asin, overall FROM reviews)
SELECT reviewer_id, asin, count(*) AS reviews, min(overall) AS min_stars, max(overall) AS max_stars
FROM r GROUP BY 1, 2 HAVING count(*) >= 2
"""


def repeated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer-product pairs reviewed more than once, with the spread of their stars."""
    return (
        unique_reviews(spark, data_dir, "reviewer_id", "asin", "overall")
        .groupBy("reviewer_id", "asin")
        .agg(F.count(F.lit(1)).alias("reviews"), F.min("overall").alias("min_stars"), F.max("overall").alias("max_stars"))
        .where(F.col("reviews") >= 2)
    )


REVIEWER_RATING_LISTS_CHECK = """
WITH r AS (SELECT DISTINCT review_id, reviewer_id, overall FROM reviews)
SELECT reviewer_id, count(*) AS n, avg(overall) AS mean_stars, list_sort(list(overall)) AS stars
FROM r GROUP BY reviewer_id
"""


def reviewer_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stars each reviewer has given, ascending with repeats, plus count and mean.

    Stars take few values, so the list is rebuilt from per-value counts
    (``array_repeat``) instead of collecting every review of a heavy reviewer.
    """
    counts = unique_reviews(spark, data_dir, "reviewer_id", "overall").groupBy("reviewer_id", "overall").agg(
        F.count(F.lit(1)).alias("c")
    )
    per = counts.groupBy("reviewer_id").agg(
        F.sum("c").cast("bigint").alias("n"),
        (F.sum(F.col("overall") * F.col("c")) / F.sum("c")).alias("mean_stars"),
        F.array_sort(F.collect_list(F.struct("overall", "c"))).alias("vc"),
    )
    return per.select(
        "reviewer_id", "n", "mean_stars",
        F.flatten(F.transform("vc", lambda s: F.array_repeat(s["overall"], s["c"].cast("int")))).alias("stars"),
    )


APPROX_DISTINCT_REVIEWERS_RSD = 0.02


def approx_distinct_reviewers(spark: SparkSession, data_dir: str, rsd: float = APPROX_DISTINCT_REVIEWERS_RSD) -> DataFrame:
    """Review rows and an estimate of distinct reviewers per product (HyperLogLog++).

    The sketch has a fixed size per product and merges across tasks, so a
    product with a large share of reviews costs the same as any other.
    """
    return load(spark, data_dir, "reviews").groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"), F.approx_count_distinct("reviewer_id", rsd).alias("est_reviewers")
    )


CLASS_OVERSAMPLE_CHECK = """
WITH r AS (SELECT DISTINCT review_id, recommended FROM reviews),
c AS (SELECT recommended, count(*) AS n FROM r GROUP BY 1),
m AS (SELECT (SELECT recommended FROM c ORDER BY n DESC, recommended ASC LIMIT 1) AS major,
             (SELECT max(n) FROM c) AS nmax),
x AS (SELECT r.review_id, r.recommended,
             CASE WHEN r.recommended = m.major THEN 1 ELSE greatest(1, m.nmax // c.n) END AS k
      FROM r JOIN c USING (recommended), m)
SELECT review_id, CAST(unnest(range(1, k + 1)) AS INTEGER) AS copy, recommended FROM x
"""


def class_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat rows of the smaller recommend class floor(major/minor) times (at least once)."""
    r = unique_reviews(spark, data_dir, "recommended")
    return q.oversample_minority(r, "recommended", "copy", prefer_major=0).select(
        "review_id", F.col("copy").cast("int").alias("copy"), "recommended"
    )


REVIEWER_NAME_PARTS_CHECK = """
WITH d AS (SELECT DISTINCT reviewer_id, reviewer_name FROM reviews WHERE reviewer_name IS NOT NULL),
p AS (SELECT reviewer_id, reviewer_name,
             regexp_split_to_array(regexp_replace(reviewer_name, '^\\s+|\\s+$', '', 'g'), '\\s+') AS parts FROM d)
SELECT reviewer_id, reviewer_name, parts[1] AS first_name, parts[len(parts)] AS last_name,
       array_to_string(parts[1:len(parts) - 1], ' ') AS given_names, CAST(len(parts) AS INTEGER) AS parts
FROM p
"""


def reviewer_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split reviewer names into first, last and given parts (case kept)."""
    from tessera.functions.parsing import strip

    d = load(spark, data_dir, "reviews").select("reviewer_id", "reviewer_name").where(
        F.col("reviewer_name").isNotNull()
    ).distinct()
    parts = F.split(strip("reviewer_name"), r"\s+")
    n = F.size(parts)
    return d.select(
        "reviewer_id",
        "reviewer_name",
        F.get(parts, 0).alias("first_name"),
        F.element_at(parts, -1).alias("last_name"),
        F.array_join(F.slice(parts, 1, F.greatest(n - 1, F.lit(0))), " ").alias("given_names"),
        n.cast("int").alias("parts"),
    )


# --------------------------------------------------------------------------- text features

REVIEW_TEXT_TOKENS_CHECK = """
WITH r AS (SELECT DISTINCT review_id, lower(review_text) AS t FROM reviews)
SELECT review_id,
       CAST(CASE WHEN t IS NULL THEN NULL WHEN t = '' THEN 1
                 WHEN regexp_matches(t, '^[ \\t\\n\\x0B\\f\\r]+$') THEN 0
                 ELSE len(regexp_split_to_array(t, '[ \\t\\n\\x0B\\f\\r]'))
                      - (length(t) - length(regexp_replace(t, '[ \\t\\n\\x0B\\f\\r]+$', ''))) END AS INTEGER) AS n_ws,
       CAST(CASE WHEN t IS NULL THEN NULL
                 ELSE len(list_filter(regexp_split_to_array(t, '[^a-zA-Z0-9_]+'), lambda x: x <> '')) END AS INTEGER) AS n_word
FROM r
"""


def review_text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per review under the white-space and the word tokeniser of the text jobs."""
    r = unique_reviews(spark, data_dir, "review_text").withColumn("t", F.lower("review_text"))
    return r.select(
        "review_id",
        tx.whitespace_token_count("t").alias("n_ws"),
        F.when(F.col("t").isNotNull(), F.size(tx.split_tokens("t", tx.NON_WORD))).cast("int").alias("n_word"),
    )


def review_terms(spark: SparkSession, data_dir: str, keep_empty: bool = False) -> DataFrame:
    """(review_id, term, tf) for every term of every non-NULL review text.

    With ``keep_empty`` a text without terms keeps one row, whose term is NULL.
    """
    explode = F.explode_outer if keep_empty else F.explode
    r = unique_reviews(spark, data_dir, "review_text").where(F.col("review_text").isNotNull())
    return (
        r.select("review_id", explode(tx.word_tokens("review_text")).alias("term"))
        .groupBy("review_id", "term")
        .agg(F.count(F.lit(1)).cast("int").alias("tf"))
    )


REVIEW_BIGRAM_COUNTS_CHECK = f"""
WITH r AS (SELECT DISTINCT review_id, {_duck_tokens('review_text')} AS t FROM reviews WHERE review_text IS NOT NULL),
b AS (SELECT review_id, t[i] || ' ' || t[i + 1] AS bigram FROM r, range(1, len(t)) AS g(i) WHERE len(t) >= 2)
SELECT bigram, count(*) AS occurrences, count(DISTINCT review_id) AS reviews FROM b
GROUP BY bigram HAVING count(*) >= 5
"""


def review_bigram_counts(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """Word pairs occurring at least ``min_count`` times across all review texts."""
    r = unique_reviews(spark, data_dir, "review_text").where(F.col("review_text").isNotNull())
    # A review's pairs come sorted, so a pair counts the review where it differs from the one before it.
    texts = r.groupBy("review_id").agg(F.collect_list("review_text").alias("texts"))
    tokens = F.transform("texts", tx.word_tokens)
    pairs = texts.select(F.sort_array(F.flatten(F.transform(tokens, tx.bigrams))).alias("pairs"))
    marked = F.transform("pairs", lambda pair, i: F.struct(pair.alias("bigram"), (~pair.eqNullSafe(F.get("pairs", i - 1))).alias("first")))
    return (
        pairs.select(F.inline(marked))
        .groupBy("bigram")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_if("first").alias("reviews"))
        .where(F.col("occurrences") >= min_count)
    )


REVIEW_VOCABULARY_CHECK = f"""
WITH r AS (SELECT DISTINCT review_id, {_duck_tokens('review_text')} AS t FROM reviews WHERE review_text IS NOT NULL),
x AS (SELECT review_id, unnest(t) AS term FROM r),
v AS (SELECT term, count(*) AS occurrences, count(DISTINCT review_id) AS doc_freq FROM x GROUP BY term
      HAVING count(DISTINCT review_id) >= 2)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, term COLLATE "C") - 1 AS INTEGER) AS position,
       term, occurrences, doc_freq
FROM v QUALIFY position < 1000
"""


def term_stats(terms: DataFrame) -> DataFrame:
    return terms.groupBy("term").agg(
        F.sum("tf").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("doc_freq")
    )


def review_vocabulary(spark: SparkSession, data_dir: str, size: int = 1000, min_df: int = 2) -> DataFrame:
    """The ``size`` most frequent terms appearing in at least ``min_df`` reviews, with counts."""
    order = [F.col("occurrences").desc(), F.col("term").asc()]
    top = term_stats(review_terms(spark, data_dir)).where(F.col("doc_freq") >= min_df).orderBy(*order).limit(size)
    return top.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("position"), "term", "occurrences", "doc_freq"
    )


REVIEW_TF_IDF_CHECK = f"""
WITH r AS (SELECT DISTINCT review_id, {_duck_tokens('review_text')} AS t FROM reviews WHERE review_text IS NOT NULL),
x AS (SELECT review_id, unnest(t) AS term FROM r),
tf AS (SELECT review_id, term, CAST(count(*) AS INTEGER) AS tf FROM x GROUP BY 1, 2),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM r)
SELECT tf.review_id, tf.term, tf.tf, df.df, tf.tf * ln((n.n + 1.0) / (df.df + 1.0)) AS weight
FROM tf JOIN df USING (term), n
"""


def fit_idf(terms: DataFrame, docs: int, out_dir: str) -> DataFrame:
    """Document frequency per term plus the document count, saved as the reusable weighting."""
    weights = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df")).withColumn("docs", F.lit(docs).cast("bigint"))
    weights.write.parquet(out_dir)
    return terms.sparkSession.read.parquet(out_dir)


def apply_idf(terms: DataFrame, weights: DataFrame) -> DataFrame:
    """weight = tf * ln((N + 1) / (df + 1)); terms unseen when fitting get df = 0."""
    docs = weights.select(F.max("docs")).first()[0] or 0
    w = terms.join(weights.drop("docs"), "term", "left")
    return w.select(
        "review_id", "term", "tf", F.coalesce("df", F.lit(0)).cast("bigint").alias("df"),
        (F.col("tf") * F.log(F.lit(docs + 1.0) / (F.coalesce("df", F.lit(0)) + 1.0))).alias("weight"),
    )


def review_tf_idf(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """TF-IDF weight of every term in every review; the fitted weighting is kept for new texts."""
    # The texts are read and split once: the weighting and the join both start from the saved counts.
    counts = f"{run_folder(spark, 'review_idf')}/terms"
    review_terms(spark, data_dir, keep_empty=True).write.parquet(counts)
    saved = spark.read.parquet(counts)
    terms = saved.where(F.col("term").isNotNull())
    docs = saved.select("review_id").distinct().count()
    weights = fit_idf(terms, docs, out_dir or f"{run_folder(spark, 'review_idf')}/weights")
    return terms.join(weights, "term").select(
        "review_id", "term", "tf", "df", (F.col("tf") * F.log((F.col("docs") + 1.0) / (F.col("df") + 1.0))).alias("weight")
    )


def review_hashed_term_counts(spark: SparkSession, data_dir: str, buckets: int = 1 << 12) -> DataFrame:
    """Each review's terms counted into ``buckets`` hash buckets: pmod(hash(term), buckets), MurmurHash3.

    Long form: one row per (review, non-empty bucket), count = terms hashed there.
    """
    r = unique_reviews(spark, data_dir, "review_text").where(F.col("review_text").isNotNull())
    terms = r.select("review_id", F.explode(tx.word_tokens("review_text")).alias("term"))
    hashed = terms.select("review_id", F.pmod(F.hash("term"), F.lit(buckets)).alias("bucket"))
    return hashed.groupBy("review_id", "bucket").agg(F.count(F.lit(1)).cast("int").alias("count"))


def stop_words_check_values() -> str:
    return ", ".join("('" + w.replace("'", "''") + "')" for w in tx.english_stop_words())


REVIEW_TOP_TERMS_BY_CLASS_CHECK = f"""
WITH s(w) AS (VALUES {stop_words_check_values()}),
r AS (SELECT DISTINCT review_id, class_name, {_duck_tokens('review_text')} AS t FROM reviews
      WHERE review_text IS NOT NULL AND class_name IS NOT NULL),
x AS (SELECT class_name, unnest(t) AS term FROM r),
c AS (SELECT class_name, term, count(*) AS occurrences FROM x WHERE term NOT IN (SELECT w FROM s) GROUP BY 1, 2)
SELECT class_name, CAST(row_number() OVER (PARTITION BY class_name ORDER BY occurrences DESC, term COLLATE "C") AS INTEGER) AS rank,
       term, occurrences
FROM c QUALIFY rank <= 10
"""


def review_top_terms_by_class(
    spark: SparkSession, data_dir: str, stop_words: list[str] | None = None, top: int = 10
) -> DataFrame:
    """The most frequent non-stop-word terms of each clothing department: the data of a word cloud."""
    words = tx.english_stop_words() if stop_words is None else stop_words
    r = unique_reviews(spark, data_dir, "review_text", "class_name").where(
        F.col("review_text").isNotNull() & F.col("class_name").isNotNull()
    )
    # Stop words are dropped after the explode: a long IN list becomes a hash-set test.
    counts = (
        r.select("class_name", F.explode(tx.word_tokens("review_text")).alias("term"))
        .where(~F.col("term").isin(*words))
        .groupBy("class_name", "term")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    ranked = top_k_per_group(counts, ["class_name"], [F.col("occurrences").desc(), F.col("term").asc()], top)
    return ranked.select("class_name", F.col("rank").cast("int"), "term", "occurrences")


# --------------------------------------------------------------------------- stand-in predictions

def _stars_as_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_reviews(spark, data_dir, "recommended", "overall").select(
        F.col("recommended").alias("label"), (F.col("overall") >= 4).cast("int").alias("prediction")
    )


REVIEW_STAR_CONFUSION_CHECK = """
WITH r AS (SELECT DISTINCT review_id, recommended AS label, CASE WHEN overall >= 4 THEN 1 ELSE 0 END AS prediction
           FROM reviews),
t AS (SELECT count(*) AS total FROM r),
cells AS (SELECT l.v AS label, p.v AS prediction,
                 (SELECT count(*) FROM r WHERE r.label = l.v AND r.prediction = p.v) AS n,
                 NULL::DOUBLE AS hit_rate
          FROM (VALUES (0), (1)) l(v), (VALUES (0), (1)) p(v)),
lm AS (SELECT l.v AS label, NULL::INTEGER AS prediction, (SELECT count(*) FROM r WHERE r.label = l.v) AS n,
              (SELECT avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) FROM r WHERE r.label = l.v) AS hit_rate
       FROM (VALUES (0), (1)) l(v)),
pm AS (SELECT NULL::INTEGER AS label, p.v AS prediction, (SELECT count(*) FROM r WHERE r.prediction = p.v) AS n,
              (SELECT avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) FROM r WHERE r.prediction = p.v) AS hit_rate
       FROM (VALUES (0), (1)) p(v)),
g AS (SELECT NULL::INTEGER AS label, NULL::INTEGER AS prediction, count(*) AS n,
             avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS hit_rate FROM r),
a AS (SELECT * FROM cells UNION ALL SELECT * FROM lm UNION ALL SELECT * FROM pm UNION ALL SELECT * FROM g)
SELECT CAST(label AS INTEGER) AS label, CAST(prediction AS INTEGER) AS prediction, n, n / t.total AS share, hit_rate
FROM a, t
"""


def confusion_with_margins(scored: DataFrame) -> DataFrame:
    """The 2x2 confusion cells (empty ones included), both margins and the total, in one aggregate.

    hit_rate on a margin is the share of its rows where label equals
    prediction; on the grand total it is the accuracy; NULL on cells.
    """
    y, p = F.col("label"), F.col("prediction")
    cells = scored.agg(*[F.count_if((y == a) & (p == b)).alias(f"c{a}{b}") for a in (0, 1) for b in (0, 1)])
    c = {(a, b): F.col(f"c{a}{b}") for a in (0, 1) for b in (0, 1)}
    total = c[0, 0] + c[0, 1] + c[1, 0] + c[1, 1]

    def row(label, pred, n, hits):
        hit = F.lit(None).cast("double") if hits is None else F.try_divide(hits, n).cast("double")
        return F.struct(
            F.lit(label).cast("int").alias("label"), F.lit(pred).cast("int").alias("prediction"),
            n.cast("bigint").alias("n"), F.try_divide(n, total).cast("double").alias("share"), hit.alias("hit_rate"),
        )

    rows = [row(a, b, c[a, b], None) for a in (0, 1) for b in (0, 1)]
    rows += [row(a, None, c[a, 0] + c[a, 1], c[a, a]) for a in (0, 1)]
    rows += [row(None, b, c[0, b] + c[1, b], c[b, b]) for b in (0, 1)]
    rows += [row(None, None, total, c[0, 0] + c[1, 1])]
    return cells.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def review_star_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix with margins of 'recommended' predicted as stars >= 4."""
    return confusion_with_margins(_stars_as_prediction(spark, data_dir))


REVIEW_STAR_BINARY_METRICS_CHECK = """
WITH r AS (SELECT DISTINCT review_id, recommended AS y, CASE WHEN overall >= 4 THEN 1 ELSE 0 END AS p FROM reviews),
c AS (SELECT count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y = 0 AND p = 0) AS tn,
             count(*) FILTER (WHERE y = 0 AND p = 1) AS fp, count(*) FILTER (WHERE y = 1 AND p = 0) AS fn FROM r),
m AS (SELECT *, (tp + tn) / (tp + tn + fp + fn) AS accuracy,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM m
"""


def review_star_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """TP, TN, FP, FN and binary metrics of the stand-in recommend prediction."""
    return ev.binary_metrics(_stars_as_prediction(spark, data_dir))


REVIEW_SCORE_AUC_CHECK = """
WITH r AS (SELECT DISTINCT review_id, recommended AS y, overall / 5.0 AS s FROM reviews),
p AS (SELECT s FROM r WHERE y = 1), n AS (SELECT s FROM r WHERE y = 0)
SELECT (SELECT count(*) FROM p) AS positives, (SELECT count(*) FROM n) AS negatives,
       (SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0 END) FROM p, n)
       / ((SELECT count(*) FROM p) * (SELECT count(*) FROM n)) AS auc
"""


def review_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of stars / 5 as a score for the recommend flag, ties counted one half."""
    r = unique_reviews(spark, data_dir, "recommended", "overall").select(
        F.col("recommended").alias("label"), (F.col("overall") / 5.0).alias("score")
    )
    return ev.rank_auc(r, "label", "score")


REVIEW_STARS_MULTICLASS_METRICS_CHECK = """
WITH r AS (SELECT DISTINCT review_id, asin, overall FROM reviews),
m AS (SELECT asin, avg(overall) AS mu FROM r GROUP BY asin),
s AS (SELECT r.overall AS y, CAST(floor(m.mu + 0.5) AS INTEGER) AS p FROM r JOIN m USING (asin)),
c AS (SELECT k AS c, count(*) FILTER (WHERE y = k) AS support, count(*) FILTER (WHERE p = k) AS predicted,
             count(*) FILTER (WHERE y = k AND p = k) AS hits FROM s, range(1, 6) g(k) GROUP BY k),
q AS (SELECT support, hits, CASE WHEN predicted > 0 THEN hits / predicted ELSE 0 END AS pr,
             hits / support AS rc FROM c WHERE support > 0)
SELECT sum(hits) / sum(support) AS accuracy, sum(pr * support) / sum(support) AS weighted_precision,
       sum(rc * support) / sum(support) AS weighted_recall,
       sum(CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END * support) / sum(support) AS weighted_f1
FROM q
"""


def review_stars_multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted P/R/F1 of predicting stars by the product's rounded mean rating.

    Reviews are first counted per product and star value, so that even the most reviewed product
    brings only a handful of rows to the window that works out its mean.
    """
    counts = unique_reviews(spark, data_dir, "asin", "overall").where(F.col("asin").isNotNull()).groupBy("asin", "overall")
    stars, product = F.col("overall"), Window.partitionBy("asin")
    mean = F.sum(stars * F.col("n")).over(product) / F.sum(F.when(stars.isNotNull(), F.col("n"))).over(product)
    scored = counts.agg(F.count(F.lit(1)).alias("n")).select(
        stars.alias("label"), F.floor(mean + 0.5).cast("int").alias("prediction"), "n"
    )
    return ev.multiclass_metrics(scored, rows="n")


# --------------------------------------------------------------------------- SQL report

REVIEW_SQL_REPORT_SQL = """
SELECT date_format(to_utc_timestamp(review_time, '{tz}'), 'yyyy-MM') AS month, class_name,
       count(*) AS reviews, avg(overall) AS mean_stars, avg(recommended) AS recommended_fraction
FROM (SELECT DISTINCT review_id, review_time, class_name, overall, recommended FROM reviews_view)
GROUP BY 1, 2
"""

REVIEW_SQL_REPORT_CHECK = """
WITH r AS (SELECT DISTINCT review_id, review_time, class_name, overall, recommended FROM reviews)
SELECT strftime(review_time AT TIME ZONE 'UTC', '%Y-%m') AS month, class_name, count(*) AS reviews,
       avg(overall) AS mean_stars, avg(recommended) AS recommended_fraction
FROM r GROUP BY 1, 2
"""


def review_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly (UTC) review volume, mean stars and recommend share per department, by SQL over a view."""
    load(spark, data_dir, "reviews").createOrReplaceTempView("reviews_view")
    return spark.sql(REVIEW_SQL_REPORT_SQL.format(tz=session_time_zone(spark)))


REVIEW_LENGTH_BY_STARS_CHECK = f"""
WITH r AS (SELECT DISTINCT review_id, overall, len({_duck_tokens('review_text')}) AS words FROM reviews
           WHERE review_text IS NOT NULL)
SELECT overall AS stars, count(*) AS reviews, avg(words) AS mean_words,
       quantile_cont(words, 0.25) AS q1_words, quantile_cont(words, 0.5) AS median_words,
       quantile_cont(words, 0.75) AS q3_words
FROM r GROUP BY overall
"""


def review_length_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review length in words per star rating: count, mean and exact quartiles.

    Quartiles come from the (stars, length) count table, so a rating holding
    most reviews is never sorted row by row in one task.
    """
    from tessera.operators.stats import exact_quantiles

    r = unique_reviews(spark, data_dir, "overall", "review_text").where(F.col("review_text").isNotNull())
    r = r.select(F.col("overall").alias("stars"), F.size(tx.word_tokens("review_text")).alias("words"))
    q = exact_quantiles(r, ["stars"], "words", (0.25, 0.5, 0.75))
    means = r.groupBy("stars").agg(F.count(F.lit(1)).alias("reviews"), F.avg("words").alias("mean_words"))
    return means.join(q, "stars").select(
        "stars", "reviews", "mean_words",
        F.col("q_0_25").alias("q1_words"), F.col("q_0_5").alias("median_words"), F.col("q_0_75").alias("q3_words"),
    )


# --------------------------------------------------------------------------- similar products

SIMILAR_PRODUCTS_CHECK = """
WITH r AS (SELECT DISTINCT reviewer_id, asin FROM reviews),
n AS (SELECT asin, count(*) AS size FROM r GROUP BY asin),
p AS (SELECT a.asin, b.asin AS similar_asin, count(*) AS shared
      FROM r a JOIN r b ON a.reviewer_id = b.reviewer_id AND a.asin <> b.asin GROUP BY 1, 2),
s AS (SELECT p.*, shared / (x.size + y.size - shared) AS similarity
      FROM p JOIN n x ON x.asin = p.asin JOIN n y ON y.asin = p.similar_asin)
SELECT asin, CAST(row_number() OVER (PARTITION BY asin ORDER BY similarity DESC, similar_asin) AS INTEGER) AS rank,
       similar_asin, shared, similarity
FROM s QUALIFY rank <= 5
"""


def similar_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each product, the ``k`` products most often reviewed by the same people.

    Similarity is the share of reviewers in common among all who reviewed either product.
    """
    pairs = load(spark, data_dir, "reviews").select("asin", "reviewer_id")
    return most_similar(pairs, "asin", "reviewer_id", k).withColumnRenamed("other", "similar_asin")


# --------------------------------------------------------------------------- exchange as JSON Lines

EXACT_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def review_json_exchange(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the reviews as compressed JSON Lines for other systems and return them as read back.

    The files go to a folder of ``out_dir`` named by a digest of the reviews. A second run over the same
    reviews finds that folder complete and leaves it, so no second copy appears. Times are UTC with microseconds.
    """
    reviews = load(spark, data_dir, "reviews").distinct()
    mark = F.xxhash64(*reviews.columns)
    n, digest, more = reviews.agg(F.count(F.lit(1)), F.bit_xor(mark), F.bit_xor(F.xxhash64(mark))).first()
    out = f"{out_dir or run_folder(spark, 'review_exchange')}/reviews-{n}-{(digest or 0) % 2**64:016x}{(more or 0) % 2**64:016x}"
    times = {"timestampFormat": EXACT_TIME, "timeZone": "UTC"}
    if not path_exists(spark, f"{out}/_SUCCESS"):
        sink_json(reviews, out, **times)
    return scan_json(spark, out, SCHEMAS["reviews"], **times)


# --------------------------------------------------------------------------- retention

REVIEWER_COHORTS_CHECK = """
WITH m AS (SELECT DISTINCT reviewer_id, CAST(date_trunc('month', review_time AT TIME ZONE 'UTC') AS DATE) AS month FROM reviews),
c AS (SELECT reviewer_id, month, min(month) OVER (PARTITION BY reviewer_id) AS cohort FROM m),
s AS (SELECT cohort, count(DISTINCT reviewer_id) AS cohort_size FROM c GROUP BY 1)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, count(*) AS active, cohort_size,
       count(*) / cohort_size AS share
FROM c JOIN s USING (cohort) GROUP BY cohort, months_since, cohort_size
"""


def reviewer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the reviewers who began in a month, how many wrote again so many months later.

    A reviewer's months are gathered as a set, which holds no more than the calendar does; months are those of UTC.
    """
    month = F.trunc(F.to_date(F.to_utc_timestamp("review_time", session_time_zone(spark))), "month")
    months = load(spark, data_dir, "reviews").groupBy("reviewer_id").agg(F.collect_set(month).alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort").cast("int")
    counts = active.groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("active") / F.col("cohort_size"))
