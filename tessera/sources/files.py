"""File readers and writers: text, CSV, JSON Lines, Parquet.

Readers take an optional schema and infer only without one (inference costs a
pass over the data). Writers name their save mode explicitly: ``error`` fails
when the target exists, ``overwrite`` replaces it; errors are raised, never
swallowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_text(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """One row per line (column ``value``); gzip is read by extension.

    A gzip file cannot be split, so ``min_partitions`` repartitions after the
    read to spread the following work.
    """
    df = spark.read.text(path)
    return df.repartition(min_partitions) if min_partitions else df


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    header: bool = True,
    sep: str = ",",
    null_value: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """A delimited file or folder; with no schema the types are inferred."""
    r = spark.read.option("header", header).option("sep", sep).option("multiLine", multi_line)
    if null_value is not None:
        r = r.option("nullValue", null_value)
    r = r.schema(schema) if schema is not None else r.option("inferSchema", True)
    return r.csv(path)


def scan_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None, **options: str) -> DataFrame:
    """JSON Lines; with no schema the types are inferred. ``options`` are those of Spark's reader."""
    r = spark.read.options(**options)
    return (r.schema(schema) if schema is not None else r).json(path)


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    r = spark.read
    return (r.schema(schema) if schema is not None else r).parquet(path)


def sink_text(df: DataFrame, path: str, files: int | None = None, mode: str = "error", compression: str = "none") -> None:
    """Write one string column as lines, ``files`` output files if given (else one per partition)."""
    out = df.coalesce(files) if files else df
    out.write.mode(mode).text(path, compression=compression)


def sink_json(df: DataFrame, path: str, mode: str = "error", compression: str = "gzip", **options: str) -> None:
    """Write JSON Lines, one object per row; NULL fields are left out. ``options`` are those of Spark's writer."""
    df.write.mode(mode).options(**options).json(path, compression=compression)


def array_as_text(c: str) -> F.Column:
    """An array column as '[a, b]' text, values ascending ('[]' when empty)."""
    return F.concat(F.lit("["), F.array_join(F.array_sort(F.col(c)).cast("array<string>"), ", "), F.lit("]"))


def sink_csv(df: DataFrame, path: str, mode: str = "error", header: bool = True) -> None:
    """Write CSV; array columns are first rendered as bracketed text (CSV has no arrays)."""
    cols = [
        array_as_text(f.name).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    df.select(*cols).write.mode(mode).option("header", header).csv(path)


def sink_parquet(df: DataFrame, path: str, mode: str = "error", partition_by: list[str] | None = None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
