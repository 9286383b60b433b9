"""Helpers shared by the corpus operators: saved tables, running totals, groups of linked rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.session import run_folder


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = run_folder(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_width(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_total(df: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one in ascending ``order``.

    Rows are dealt into ranges of the order, each range is summed by a window of its own, and
    the ranges' totals (one row per shuffle partition) give every range its offset. ``df``
    should hold only narrow columns; it is saved once so that the ranges stay fixed.
    """
    ranges = df.repartitionByRange(shuffle_width(df), *order)
    ranges = save(ranges.withColumn("_range", F.spark_partition_id()), "ranges")
    return total_over_ranges(ranges, "_range", order, value, name).drop("_range")


def total_over_ranges(df: DataFrame, range_col: str, order: list[str], value: str, name: str) -> DataFrame:
    """The same for a saved table whose ``range_col`` already numbers consecutive ranges of the order."""
    totals = df.groupBy(range_col).agg(F.sum(value).alias("_sum"))
    before = F.sum("_sum").over(Window.orderBy(range_col).rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(range_col, F.coalesce(before, F.lit(0)).alias("_offset"))
    earlier = Window.partitionBy(range_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn(name, F.coalesce(F.sum(value).over(earlier), F.lit(0)))
    joined = local.join(F.broadcast(offsets), range_col)
    return joined.withColumn(name, (F.col(name) + F.col("_offset")).cast("bigint")).drop("_offset")


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by as few as keep the same groups: every member linked to its group's smallest."""
    names, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(names))
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    member = root != np.arange(len(names))
    return names[member], names[root[member]]


def components(links: DataFrame) -> DataFrame:
    """Groups of linked ids. ``links`` has two bigint columns; returns (node, component).

    ``component`` is the smallest id reachable; ids without links are absent. Each pass points
    every id's larger neighbours, then its smaller ones, at the smallest id it knows, which
    settles in about log(n) passes whatever the shape of a group. Passes are saved tables.
    """
    a, b = links.columns
    stars = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node > low").distinct()
    stars, seen = save(stars, "links"), None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == seen or state[0] == 0:
            return stars.withColumnRenamed("low", "component")
        seen = state
        both = stars.union(stars.select("low", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("low")).alias("to"))
        up = both.where("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("to").alias("low"))
        up = up.distinct()
        least = up.groupBy("node").agg(F.min("low").alias("to"))
        down = up.join(least, "node").where("low > to").select(F.col("low").alias("node"), F.col("to").alias("low"))
        stars = save(down.union(least).distinct(), "links")


def runs(*keys: np.ndarray) -> Iterator[slice]:
    """Slices over which all of the key columns stay the same."""
    n = len(keys[0])
    if n:
        change = np.any([k[1:] != k[:-1] for k in keys], axis=0)
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), n]
        yield from (slice(i, j) for i, j in zip(cuts, cuts[1:]))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows (all of a smaller table, never over twice as many), chosen by a hash of ``key``."""
    share = min(1.0, rows / max(df.count(), 1))
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))).limit(2 * rows)


def key_share(key: str, parts: int, part: int):
    """True for the rows whose key, as text, has a CRC-32 that leaves ``part`` when divided by ``parts``."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def wider(df: DataFrame, more: str) -> StructType:
    """The schema of ``df`` with more columns at its end."""
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])
