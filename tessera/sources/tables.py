"""Declared schemas of the raw input tables and a loader that applies them.

Reading with a declared schema skips inference, pins the column types the jobs
rely on, and lets the Parquet reader prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "flights": _schema(
        ("flight_id", _L), ("year", _I), ("month", _I), ("dom", _I), ("dow", _I), ("carrier", _S),
        ("flight", _I), ("tailnum", _S), ("origin", _S), ("dest", _S), ("depart", _D), ("dep_delay", _S),
        ("air_time", _I), ("distance", _I), ("duration", _I),
    ),
    "airports": _schema(
        ("faa", _S), ("name", _S), ("lat", _D), ("lon", _D), ("alt", _I), ("tz", _I), ("dst", _S),
    ),
    "reviews": _schema(
        ("review_id", _L), ("reviewer_id", _S), ("asin", _S), ("reviewer_name", _S), ("overall", _I),
        ("summary", _S), ("review_text", _S), ("helpful_votes", _I), ("review_time", _TS),
        ("recommended", _I), ("age", _I), ("class_name", _S),
    ),
    "order_lines": _schema(
        ("order_id", _L), ("product_id", _I), ("add_to_cart_order", _I), ("reordered", _I), ("ordered_at", _TS),
    ),
    "products": _schema(
        ("product_id", _I), ("product_name", _S), ("flavor", _S), ("food", _S), ("price", _D), ("type", _S),
    ),
    "messages": _schema(("seq", _L), ("received_at", _TS), ("line", _S)),
    "lexicon": _schema(("word", _S), ("polarity", _D), ("subjectivity", _D)),
    "questions": _schema(
        ("question_id", _L), ("created_at", _TS), ("title", _S), ("post", _S), ("tags", _S),
    ),
    "news": _schema(
        ("article_id", _L), ("title", _S), ("text", _S), ("subject", _S), ("date_text", _S),
        ("description", _S), ("feed", _S),
    ),
    "complaints": _schema(
        ("complaint_id", _L), ("date_received", _S), ("product", _S), ("sub_product", _S), ("issue", _S),
        ("company", _S), ("state", _S), ("consumer_consent", _S), ("submitted_via", _S),
    ),
    "listings": _schema(
        ("listing_no", _L), ("list_date", _S), ("off_market_date", _S), ("city", _S), ("list_price", _D),
        ("sales_close_price", _D), ("acres", _D), ("fireplaces", _I), ("baths_total", _I), ("bedrooms", _I),
        ("foundation_size", _D), ("roof", _S), ("garage_description", _S), ("assumable_mortgage", _S),
    ),
    "accounts": _schema(
        ("account_id", _L), ("names", _S), ("age", _D), ("total_purchase", _D), ("account_manager", _I),
        ("years", _D), ("num_sites", _D), ("onboard_date", _S), ("location", _S), ("company", _S), ("churn", _I),
    ),
    "workbooks": _schema(("workbook_id", _L), ("file_name", _S), ("content", T.BinaryType())),
    "nation": _schema(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def register_views(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Register each named table as a session view of the same name."""
    for name in names:
        load(spark, data_dir, name).createOrReplaceTempView(name)
