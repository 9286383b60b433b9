"""Statistics operators: quantiles, histograms, summaries, correlations, densities.

Each operator is a fixed number of aggregations whatever the number of columns
or groups, and only bounded results (a row of scalars) ever reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import work_root


def _q_name(p: float) -> str:
    return "q_" + f"{p:g}".replace(".", "_")


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Rows per (group, value) with NULL values left out.

    For a value with a small domain (minutes of delay, star ratings) this table
    is tiny however many rows there are, and the map-side partial aggregate
    keeps a hot group from landing whole on one task.
    """
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def with_positions(vc: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Add each value's 0-based first and past-the-end positions in the group's sorted order, and n."""
    by_value = Window.partitionBy(*group_cols).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group_cols)
    return (
        vc.withColumn("pos_end", F.sum("cnt").over(by_value))
        .withColumn("pos_start", F.col("pos_end") - F.col("cnt"))
        .withColumn("n", F.sum("cnt").over(whole))
    )


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[float]
) -> DataFrame:
    """Exact quantiles by linear interpolation at position (n - 1) p of the sorted values.

    Works on the (group, value) count table, so no group's values are ever held
    in one task; only the distinct values of a group are sorted.
    Columns: group columns, ``n``, and ``q_<p>`` per probability.
    """
    return exact_quantiles_from_counts(value_counts(df, group_cols, value_col), group_cols, value_col, probs)


def closest_rank_values(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    rel_tol: float = 0.01,
    abs_tol: float = 1.0,
) -> DataFrame:
    """Per group and p, an observed value whose rank matches p n.

    The value whose count of values <= it is closest to p n is taken when that
    count lies within ``rel_tol * n + abs_tol`` of p n; otherwise (a long run of
    tied values) the smallest value whose cumulative count reaches p n. Built on
    the (group, value) count table, so it is exact, mergeable and bounded by the
    number of distinct values per group rather than by rows.
    Columns: group columns, ``p``, ``value``.
    """
    pos = with_positions(value_counts(df, group_cols, value_col), group_cols, value_col)
    p_arr = F.array(*[F.lit(float(p)) for p in probs])
    cand = pos.select(*group_cols, value_col, "pos_end", "n", F.explode(p_arr).alias("p"))
    target = F.col("p") * F.col("n")
    dist = F.abs(F.col("pos_end") - target)
    best = cand.groupBy(*group_cols, "p").agg(
        F.min(F.struct(dist.alias("d"), F.col(value_col).alias("v"))).alias("b"),
        F.min(F.when(F.col("pos_end") >= target, F.col(value_col))).alias("inverse_cdf"),
        F.first("n").alias("n"),
    )
    ok = F.col("b.d") <= F.lit(rel_tol) * F.col("n") + F.lit(abs_tol)
    return best.select(*group_cols, "p", F.when(ok, F.col("b.v")).otherwise(F.col("inverse_cdf")).alias("value"))


def box_summary(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Tukey box-plot figures per group: quartiles, 1.5 IQR fences, whiskers, outliers.

    The (group, value) count table is used twice, so it is saved to the
    checkpoint folder once instead of being recomputed from the input.
    """
    work_root(df.sparkSession)
    vc = value_counts(df, group_cols, value_col).checkpoint()
    q = exact_quantiles_from_counts(vc, group_cols, value_col, (0.25, 0.5, 0.75))
    q = (
        q.withColumn("iqr", F.col("q_0_75") - F.col("q_0_25"))
        .withColumn("lower_fence", F.col("q_0_25") - 1.5 * F.col("iqr"))
        .withColumn("upper_fence", F.col("q_0_75") + 1.5 * F.col("iqr"))
    )
    v = F.col(value_col)
    tails = (
        vc.join(q.select(*group_cols, "lower_fence", "upper_fence"), list(group_cols))
        .groupBy(*group_cols)
        .agg(
            F.min(F.when(v >= F.col("lower_fence"), v)).alias("whisker_low"),
            F.max(F.when(v <= F.col("upper_fence"), v)).alias("whisker_high"),
            F.coalesce(
                F.sum(F.when((v < F.col("lower_fence")) | (v > F.col("upper_fence")), F.col("cnt"))),
                F.lit(0),
            ).cast("bigint").alias("outliers"),
        )
    )
    return q.join(tails, list(group_cols)).select(
        *group_cols,
        F.col("n").cast("bigint").alias("n"),
        F.col("q_0_25").alias("q1"),
        F.col("q_0_5").alias("median"),
        F.col("q_0_75").alias("q3"),
        "lower_fence",
        "upper_fence",
        "whisker_low",
        "whisker_high",
        "outliers",
    )


def exact_quantiles_from_counts(
    vc: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[float]
) -> DataFrame:
    """``exact_quantiles`` over an existing (group, value, cnt) table."""
    pos = with_positions(vc, group_cols, value_col)
    aggs = [F.first("n").alias("n")]
    for p in probs:
        at = (F.col("n") - 1) * F.lit(p)
        lo, hi = F.floor(at), F.ceil(at)
        v_lo = F.max(F.when((F.col("pos_start") <= lo) & (lo < F.col("pos_end")), F.col(value_col)))
        v_hi = F.max(F.when((F.col("pos_start") <= hi) & (hi < F.col("pos_end")), F.col(value_col)))
        aggs.append((v_lo + (v_hi - v_lo) * F.first(at - lo)).cast("double").alias(_q_name(p)))
    return pos.groupBy(*group_cols).agg(*aggs)


def equal_width_histogram(df: DataFrame, value_col: str, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins between the minimum and maximum.

    Bin b covers [lo + (b-1) w, lo + b w); the maximum goes in the last bin, and
    every value goes in bin 1 when all values are equal. All bins are returned.
    The input is reduced once to a (value, count) table, saved to the
    checkpoint folder; the range and the bins are both read from that table,
    so the input (and any shuffle behind it) is evaluated a single time.
    """
    spark = df.sparkSession
    work_root(spark)
    v = F.col(value_col).cast("double")
    vc = df.where(v.isNotNull()).groupBy(v.alias("x")).agg(F.count(F.lit(1)).alias("cnt")).checkpoint()
    lo, hi = vc.agg(F.min("x"), F.max("x")).first()
    if lo is None:
        return spark.range(1, bins + 1).select(
            F.col("id").cast("int").alias("bin"),
            F.lit(None).cast("double").alias("lower"),
            F.lit(None).cast("double").alias("upper"),
            F.lit(0).cast("bigint").alias("flights"),
        )
    width = (hi - lo) / bins
    if width == 0:
        b = F.lit(1)
    else:
        b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = vc.groupBy(b.alias("bin")).agg(F.sum("cnt").alias("cnt"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("cnt"), F.lit(0)).cast("bigint").alias("flights"),
    )


def describe_columns(df: DataFrame, cols: Sequence[str], decimals: int | None = 2) -> DataFrame:
    """Count, mean, sample sd, min and max of each column, as one row per column.

    One aggregation computes every column's figures; the unpivot happens on the
    single result row.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)

    def rnd(e: Column) -> Column:
        return F.round(e, decimals) if decimals is not None else e

    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("n"),
            rnd(F.col(f"mean{i}")).alias("mean"),
            rnd(F.when(F.col(f"n{i}") > 1, F.col(f"sd{i}"))).alias("sd"),
            rnd(F.col(f"min{i}")).alias("min"),
            rnd(F.col(f"max{i}")).alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def correlation_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns over rows where all are non-NULL.

    NULL for a pair involving a constant column; 1 on the diagonal otherwise.
    One aggregation computes every pair.
    """
    complete = df.where(F.lit(True) if not cols else _all_present(cols))
    aggs = []
    for i, a in enumerate(cols):
        aggs.append(F.stddev_pop(F.col(a).cast("double")).alias(f"s{i}"))
        for j in range(i + 1, len(cols)):
            x, y = F.col(a).cast("double"), F.col(cols[j]).cast("double")
            # corr() divides by zero on a constant column under ANSI mode; covariance over the
            # product of deviations with try_divide gives NULL instead.
            aggs.append(F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias(f"c{i}_{j}"))
    wide = complete.agg(*aggs)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            ok = (F.col(f"s{i}") > 0) & (F.col(f"s{j}") > 0)
            if i == j:
                val = F.when(ok, F.lit(1.0))
            else:
                lo, hi = min(i, j), max(i, j)
                val = F.when(ok, F.col(f"c{lo}_{hi}"))
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), val.cast("double").alias("corr")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _all_present(cols: Sequence[str]) -> Column:
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def gaussian_density(df: DataFrame, value_col: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid from min to max.

    Bandwidth h = s n^(-1/5) with s the sample standard deviation (Scott's rule).
    A first aggregation fixes n, s, min and max. Then equal values are counted,
    and each distinct value adds its kernel, weighted by its count, to every
    grid point; the sums are combined before the shuffle.
    """
    x = F.col(value_col).cast("double")
    n, s, lo, hi = df.agg(F.count(x), F.stddev_samp(x), F.min(x), F.max(x)).first()
    spark = df.sparkSession
    grid = [lo + k * (hi - lo) / (points - 1) for k in range(points)] if n else [None] * points
    if not n or s is None or s == 0:
        rows = [(k, grid[k], None) for k in range(points)]
        return spark.createDataFrame(rows, "k int, g double, density double")
    h = s * n ** (-0.2)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    values = df.where(x.isNotNull()).groupBy(x.alias("x")).agg(F.count(F.lit(1)).alias("n"))
    at = values.select("x", "n", F.posexplode(F.array(*map(F.lit, grid))).alias("k", "g"))
    away = (F.col("g") - F.col("x")) / F.lit(h)
    return at.groupBy("k", "g").agg((F.sum(F.col("n") * F.exp(-0.5 * away * away)) * norm).alias("density"))
