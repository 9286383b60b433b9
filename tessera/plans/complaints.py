"""Consumer-complaint jobs: profiling, cleaning and a monthly count by product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import first_date, strip
from tessera.operators import quality as q
from tessera.session import SavedTables, run_folder
from tessera.sources.tables import load

REQUIRED = ["date_received", "product", "sub_product", "state", "consumer_consent"]
SPARSE_THRESHOLD = 0.7


def complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "complaints")


# --------------------------------------------------------------------------- cleaning

_DUCK_RECEIVED = """coalesce(try_strptime(trim(date_received), '%m/%d/%Y'), try_strptime(trim(date_received), '%Y-%m-%d'))"""

COMPLAINT_RECORD_CLEANING_CHECK = f"""
WITH d AS (SELECT DISTINCT * FROM complaints),
c AS (SELECT CAST({_DUCK_RECEIVED} AS DATE) AS received, lower(trim(product)) AS product,
             coalesce(sub_product, 'Unknown') AS sub_product, company FROM d)
SELECT CAST(year(received) AS INTEGER) AS year, CAST(month(received) AS INTEGER) AS month, product,
       count(*) AS complaints, count(DISTINCT company) AS companies,
       count(*) FILTER (WHERE sub_product = 'Unknown') AS unknown_sub
FROM c WHERE received IS NOT NULL GROUP BY 1, 2, 3
"""

DATE_PATTERNS = ("MM/dd/yyyy", "yyyy-MM-dd")


def clean_complaints(raw: DataFrame) -> DataFrame:
    """Deduplicated complaints with a recovered ``received`` date, defaults filled and ``copies``, the rows they had.

    Rows whose date cannot be read are kept here with ``received`` NULL so the
    caller can count them before dropping.
    """
    state = F.col("state")
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).select(
        "complaint_id",
        first_date(strip("date_received"), *DATE_PATTERNS).alias("received"),
        F.lower(strip("product")).alias("product"),
        F.coalesce(F.col("sub_product"), F.lit("Unknown")).alias("sub_product"),
        "issue",
        "company",
        F.when(state.isNull() | (strip(state) == ""), F.lit("Unknown")).otherwise(state).alias("state"),
        F.coalesce(F.col("consumer_consent"), F.lit("N/A")).alias("consumer_consent"),
        "submitted_via",
        "copies",
    )


def complaint_record_cleaning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the complaint records and count complaints by (year, month, product).

    Writes the cleaned table (Parquet) and a one-row report of rows read,
    duplicates removed and rows dropped for an unreadable date.
    """
    out, tables = out_dir or run_folder(spark, "complaint_cleaning"), SavedTables(spark, "complaint_rows")
    cleaned = tables.save(clean_complaints(complaints(spark, data_dir)))
    cleaned.where(F.col("received").isNotNull()).drop("copies").write.parquet(f"{out}/cleaned")
    report = cleaned.agg(
        F.count(F.lit(1)).alias("rows_deduplicated"),
        F.count_if(F.col("received").isNull()).alias("dropped_unreadable_date"),
        F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_read"),
    )
    report.write.parquet(f"{out}/report")
    tables.release(cleaned)
    kept = spark.read.parquet(f"{out}/cleaned")
    return kept.groupBy(
        F.year("received").alias("year"), F.month("received").alias("month"), "product"
    ).agg(
        F.count(F.lit(1)).alias("complaints"),
        F.countDistinct("company").alias("companies"),
        F.count_if(F.col("sub_product") == "Unknown").alias("unknown_sub"),
    )


# --------------------------------------------------------------------------- profiles

COMPLAINT_MISSING_PROFILE_CHECK = """
SELECT column_name, nulls, 0::BIGINT AS nans, empties, (nulls + empties) / rows AS missing_fraction FROM (
  SELECT 'complaint_id' AS column_name, count(*) FILTER (WHERE complaint_id IS NULL) AS nulls, 0::BIGINT AS empties, count(*) AS rows FROM complaints
  UNION ALL SELECT 'date_received', count(*) FILTER (WHERE date_received IS NULL), count(*) FILTER (WHERE date_received = ''), count(*) FROM complaints
  UNION ALL SELECT 'product', count(*) FILTER (WHERE product IS NULL), count(*) FILTER (WHERE product = ''), count(*) FROM complaints
  UNION ALL SELECT 'sub_product', count(*) FILTER (WHERE sub_product IS NULL), count(*) FILTER (WHERE sub_product = ''), count(*) FROM complaints
  UNION ALL SELECT 'issue', count(*) FILTER (WHERE issue IS NULL), count(*) FILTER (WHERE issue = ''), count(*) FROM complaints
  UNION ALL SELECT 'company', count(*) FILTER (WHERE company IS NULL), count(*) FILTER (WHERE company = ''), count(*) FROM complaints
  UNION ALL SELECT 'state', count(*) FILTER (WHERE state IS NULL), count(*) FILTER (WHERE state = ''), count(*) FROM complaints
  UNION ALL SELECT 'consumer_consent', count(*) FILTER (WHERE consumer_consent IS NULL), count(*) FILTER (WHERE consumer_consent = ''), count(*) FROM complaints
  UNION ALL SELECT 'submitted_via', count(*) FILTER (WHERE submitted_via IS NULL), count(*) FILTER (WHERE submitted_via = ''), count(*) FROM complaints
)
"""


def complaint_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the complaint table: NULL, NaN and empty counts and the missing fraction."""
    return q.missing_profile(complaints(spark, data_dir))


COMPLAINT_DUPLICATE_PROFILE_CHECK = """
SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM complaints)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM complaints)) AS duplicate_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM complaints))) / count(*) AS duplicate_rate
FROM complaints
"""


def complaint_duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows, distinct rows and the duplicate rate of the complaint table."""
    return q.duplicate_profile(complaints(spark, data_dir))


COMPLAINT_SPARSE_COLUMNS_CHECK = """
SELECT column_name, nulls / rows AS null_fraction, nulls / rows > 0.7 AS dropped FROM (
  SELECT 'complaint_id' AS column_name, count(*) FILTER (WHERE complaint_id IS NULL) AS nulls, count(*) AS rows FROM complaints
  UNION ALL SELECT 'date_received', count(*) FILTER (WHERE date_received IS NULL), count(*) FROM complaints
  UNION ALL SELECT 'product', count(*) FILTER (WHERE product IS NULL), count(*) FROM complaints
  UNION ALL SELECT 'sub_product', count(*) FILTER (WHERE sub_product IS NULL), count(*) FROM complaints
  UNION ALL SELECT 'issue', count(*) FILTER (WHERE issue IS NULL), count(*) FROM complaints
  UNION ALL SELECT 'company', count(*) FILTER (WHERE company IS NULL), count(*) FROM complaints
  UNION ALL SELECT 'state', count(*) FILTER (WHERE state IS NULL), count(*) FROM complaints
  UNION ALL SELECT 'consumer_consent', count(*) FILTER (WHERE consumer_consent IS NULL), count(*) FROM complaints
  UNION ALL SELECT 'submitted_via', count(*) FILTER (WHERE submitted_via IS NULL), count(*) FROM complaints
)
"""


def complaint_sparse_columns(
    spark: SparkSession, data_dir: str, threshold: float = SPARSE_THRESHOLD, out_dir: str | None = None
) -> DataFrame:
    """Report each column's NULL fraction and write the table without the too-sparse columns."""
    df = complaints(spark, data_dir)
    report, dropped = q.sparse_columns(df, threshold)
    out = out_dir or run_folder(spark, "complaint_sparse")
    df.drop(*dropped).write.parquet(f"{out}/kept_columns")
    return report


COMPLAINT_COMPLETE_ROWS_CHECK = """
SELECT DISTINCT * FROM complaints
WHERE coalesce(date_received, '') NOT IN ('', 'NaN') AND coalesce(product, '') NOT IN ('', 'NaN')
  AND coalesce(sub_product, '') NOT IN ('', 'NaN') AND coalesce(state, '') NOT IN ('', 'NaN')
  AND coalesce(consumer_consent, '') NOT IN ('', 'NaN')
"""


def complaint_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints with every required field present (NULL, '' and 'NaN' are missing)."""
    return q.complete_rows(complaints(spark, data_dir).dropDuplicates(), REQUIRED)


def complaint_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A unique, increasing but not consecutive id for every complaint row, repeats included.

    The id encodes the partition and the position within it, so no shuffle or
    single task is needed; it is a row label, never a join key.
    """
    return complaints(spark, data_dir).select("complaint_id", F.monotonically_increasing_id().alias("row_id"))


COMPLAINT_CHANNEL_MONTH_CHECK = f"""
WITH d AS (SELECT DISTINCT * FROM complaints),
c AS (SELECT CAST({_DUCK_RECEIVED} AS DATE) AS received, submitted_via FROM d),
g AS (SELECT CAST(year(received) AS INTEGER) AS year, CAST(month(received) AS INTEGER) AS month, submitted_via,
             count(*) AS complaints FROM c WHERE received IS NOT NULL GROUP BY 1, 2, 3)
SELECT year, month, submitted_via, complaints, complaints / sum(complaints) OVER (PARTITION BY year, month) AS share
FROM g
"""


def complaint_channel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per submission channel and calendar month, with each channel's share of the month.

    Same cleaning as complaint_record_cleaning: whole-row repeats once, rows
    whose date cannot be read are left out.
    """
    cleaned = clean_complaints(complaints(spark, data_dir)).where(F.col("received").isNotNull())
    counts = cleaned.groupBy(
        F.year("received").alias("year"), F.month("received").alias("month"), "submitted_via"
    ).agg(F.count(F.lit(1)).alias("complaints"))
    totals = counts.groupBy("year", "month").agg(F.sum("complaints").alias("_t"))
    return counts.join(totals, ["year", "month"]).select(
        "year", "month", "submitted_via", "complaints", (F.col("complaints") / F.col("_t")).alias("share")
    )
