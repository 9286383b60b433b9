"""Data-quality operators: missing-value and duplicate profiles, sparse columns, complete rows, rebalancing.

Profiles are one aggregation over every column at once, unpivoted on the
single result row, so the number of jobs does not grow with the column count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATS = (T.FloatType, T.DoubleType)


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, _FLOATS)


def _is_text(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.StringType)


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: NULL count, NaN count (float columns only), exact-empty text count, missing fraction."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        x = F.col(f"`{c}`")
        aggs.append(F.count_if(x.isNull()).alias(f"nul{i}"))
        aggs.append((F.count_if(F.isnan(x)) if _is_float(df, c) else F.lit(0).cast("bigint")).alias(f"nan{i}"))
        aggs.append((F.count_if(x == "") if _is_text(df, c) else F.lit(0).cast("bigint")).alias(f"emp{i}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"nul{i}").alias("nulls"),
            F.col(f"nan{i}").alias("nans"),
            F.col(f"emp{i}").alias("empties"),
            F.try_divide(F.col(f"nul{i}") + F.col(f"nan{i}") + F.col(f"emp{i}"), F.col("_rows")).alias(
                "missing_fraction"
            ),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def duplicate_profile(df: DataFrame) -> DataFrame:
    """Total rows, rows distinct over all columns (NULLs equal), duplicates and their rate."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        F.try_divide(F.col("rows") - F.col("distinct_rows"), F.col("rows")).alias("duplicate_rate"),
    )


def null_fractions(df: DataFrame) -> DataFrame:
    """Per column, the fraction of NULL values (empty text is not NULL)."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)
    ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.try_divide(F.col(f"n{i}"), F.col("_rows")).alias("null_fraction"))
        for i, c in enumerate(df.columns)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def sparse_columns(df: DataFrame, threshold: float) -> tuple[DataFrame, list[str]]:
    """Null-fraction report with a ``dropped`` flag, and the names of the columns to drop.

    Only the one-row-per-column report reaches the driver.
    """
    report = null_fractions(df).withColumn("dropped", F.col("null_fraction") > F.lit(threshold))
    dropped = [r.column_name for r in report.where("dropped").select("column_name").collect()]
    return report, dropped


def missing_text(c: Column) -> Column:
    """NULL, empty text or the text 'NaN' (no trimming) counts as missing."""
    return c.isNull() | (c == "") | (c == "NaN")


def complete_rows(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows where no required column is missing (NULL, '' or 'NaN'; NaN for floats)."""
    cond = F.lit(True)
    for c in required:
        x = F.col(f"`{c}`")
        miss = (x.isNull() | F.isnan(x)) if _is_float(df, c) else missing_text(x) if _is_text(df, c) else x.isNull()
        cond = cond & ~miss
    return df.where(cond)


def oversample_minority(
    df: DataFrame, label_col: str, copy_col: str = "copy", prefer_major: object = 0
) -> DataFrame:
    """Repeat every row of each non-largest class r = max(1, floor(largest / class size)) times.

    Class sizes are one small aggregate collected to the driver; each row is
    repeated by exploding ``sequence(1, r)``, so the plan stays the same size
    whatever the ratio. ``copy`` numbers the repeats from 1; the largest class
    keeps one copy. Ties for largest go to ``prefer_major``.
    """
    sizes = {r[0]: r[1] for r in df.groupBy(label_col).count().collect()}
    if not sizes:
        return df.withColumn(copy_col, F.lit(1))
    major = max(sizes, key=lambda k: (sizes[k], k == prefer_major))
    ratio = F.lit(1)
    for cls, n in sizes.items():
        if cls != major and cls is not None:
            ratio = F.when(F.col(label_col) == F.lit(cls), F.lit(max(1, sizes[major] // n))).otherwise(ratio)
    return df.withColumn(copy_col, F.explode(F.sequence(F.lit(1), ratio)))
