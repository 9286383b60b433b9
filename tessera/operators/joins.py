"""Joins against lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups within both bounds are shipped to every task instead of shuffled.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 << 20


def estimated_bytes(df: DataFrame) -> int | None:
    """The planner's size estimate of ``df`` in bytes (an upper bound for derived tables)."""
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:  # an estimate is optional; the row count alone still bounds the broadcast
        return None
    # Estimates of derived tables multiply through joins and stop meaning anything.
    return size if size < (1 << 60) else None


def row_bytes(df: DataFrame) -> int:
    """Spark's default size of a row of ``df``."""
    return df._jdf.schema().defaultSize()


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and is known to stay below ``max_bytes``.

    Counting stops early: only ``max_rows + 1`` rows are read, so the check
    stays cheap even when the table turns out to be large. Wide rows (arrays,
    long text) are caught by the planner's estimate, or by their default sizes
    where that has lost its meaning.
    """
    size = estimated_bytes(df)
    if size is not None and size > max_bytes:
        return False
    rows = df.limit(max_rows + 1).count()
    return rows <= max_rows and (size is not None or rows * row_bytes(df) <= max_bytes)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | list[str] | object,
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Join ``facts`` to a lookup, broadcasting the lookup when it is provably small.

    Beyond ``max_rows`` the plain join is left to the planner (sort-merge with
    adaptive skew handling), so the job still runs when a lookup grows.
    """
    side = F.broadcast(lookup) if fits_broadcast(lookup, max_rows, max_bytes) else lookup
    return facts.join(side, on, how)
