"""Relational operators: zero-filled contingency tables, top-k per group, set differences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import work_root


def zero_filled_long(
    df: DataFrame,
    row_col: str,
    pivot_col: str,
    value_name: str = "count",
    pivot_values: Sequence | None = None,
) -> DataFrame:
    """Row counts for every (row value, pivot value) pair, 0 for absent pairs, in long form.

    The pivot column's values are gathered in one row and unfolded for each row value; the pairs
    that occur are counted once and joined to that.
    """
    if pivot_values is None:
        values = df.agg(F.sort_array(F.collect_set(pivot_col))).scalar()
    else:
        values = F.array(*map(F.lit, pivot_values))
    counts = df.groupBy(row_col, pivot_col).agg(F.count(F.lit(1)).alias("_n"))
    grid = counts.select(F.col(row_col).alias("_row")).distinct().select("_row", F.explode(values).alias("_value"))
    found = grid["_row"].eqNullSafe(counts[row_col]) & (grid["_value"] == counts[pivot_col])
    return grid.join(counts, found, "left").select(
        F.col("_row").alias(row_col), F.col("_value").alias(pivot_col), F.coalesce("_n", F.lit(0)).cast("bigint").alias(value_name)
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    Spark plans a rank filter over a window as a per-partition group limit
    before the shuffle, so only k rows per group and task move.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def subtract_all(left: DataFrame, right: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
    """Remove from ``left`` every row that occurs in ``right``; surviving repeats stay.

    A NULL-safe anti join on every column, or on those in ``on``: unlike ``subtract`` it keeps
    duplicates, and unlike ``exceptAll`` it removes all copies of a matched row.
    """
    cond = None
    for c in on or left.columns:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return left.join(right, cond, "left_anti")


def union_tagged(frames: dict[str, DataFrame], tag_col: str = "source") -> DataFrame:
    """Stack tables by column name, each row tagged with the name of the table it came from."""
    out = None
    for tag, df in frames.items():
        t = df.withColumn(tag_col, F.lit(tag))
        out = t if out is None else out.unionByName(t, allowMissingColumns=True)
    return out


def repeated_keys(df: DataFrame, key_cols: Sequence[str], min_count: int = 2) -> DataFrame:
    """Keys seen at least ``min_count`` times, with their count (a GROUP BY ... HAVING)."""
    return df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") >= min_count)


def cast_columns(df: DataFrame, types: dict[str, str], strip_names: bool = False) -> DataFrame:
    """Cast many columns in one projection with ``try_cast`` (bad input becomes NULL).

    With ``strip_names`` spaces are removed from every column name.
    """
    cols = []
    for c in df.columns:
        e = F.col(f"`{c}`")
        if c in types:
            e = e.try_cast(types[c])
        cols.append(e.alias(c.replace(" ", "") if strip_names else c))
    return df.select(*cols)


def exclude_values(df: DataFrame, col: str, values: Sequence, keep_null: bool = True) -> DataFrame:
    """Rows whose ``col`` is not one of ``values``; NULLs are kept unless ``keep_null`` is False.

    A bare NOT IN drops NULL rows because the comparison is unknown.
    """
    cond = ~F.col(col).isin(*values)
    return df.where((cond | F.col(col).isNull()) if keep_null else cond)


def index_rows(df: DataFrame, name: str, start: int = 0) -> DataFrame:
    """Number rows consecutively from ``start`` in partition order, in parallel.

    Each partition numbers its rows locally (``monotonically_increasing_id``), and a running sum of the
    partitions' row counts, a table of one row per partition, is joined as their offsets. ``df`` should
    be materialised (written to the checkpoint folder) so that its partitions do not change between passes.
    """
    local = df.select("*", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m"))
    before = F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1))
    offsets = local.groupBy("_p").agg(F.count(F.lit(1)).alias("_n")).select("_p", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_m") - F.shiftleft(F.col("_p").cast("bigint"), 33) + start
    return local.join(F.broadcast(offsets), "_p").select(*df.columns, place.cast("bigint").alias(name))


def running_sums(df: DataFrame, order: Sequence[Column], sums: dict[str, str]) -> DataFrame:
    """Add running sums over the whole table: ``sums`` maps each new column to the column it adds up.

    A sum covers the row itself and all rows before it under ``order``, which must tell rows apart. Rows are
    dealt into ranges of the order and saved; each range is summed by a window of its own, and the ranges'
    totals, a table of one row per partition, are joined as offsets.
    """
    work_root(df.sparkSession)
    ranges = df.repartitionByRange(*order).withColumn("_p", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("_p").agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    offsets = totals.select("_p", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_{n}") for n in sums])
    so_far = Window.partitionBy("_p").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranges.select("*", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(n) for n, c in sums.items()])
    return local.join(F.broadcast(offsets), "_p").select(*df.columns, *[(F.col(n) + F.col(f"_{n}")).alias(n) for n in sums])


def ordered_positions(df: DataFrame, order: Sequence[Column], name: str = "rank", start: int = 1) -> DataFrame:
    """Global positions (from ``start``) under a total ``order``, without a single-partition window.

    The sort range-partitions the rows, so partition order follows the sort
    order; the sorted rows are saved to the checkpoint folder and then
    numbered per partition with offsets.
    """
    work_root(df.sparkSession)
    return index_rows(df.orderBy(*order).checkpoint(), name, start)
