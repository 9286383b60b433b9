"""Reproducible per-key uniform numbers.

A seeded ``rand()`` or ``randomSplit`` depends on how rows are partitioned, so
the same data read with a different layout would sample or split differently.
These helpers derive the number from the key alone: the first eight hex digits
of ``md5('<seed>:<key>')`` read as an integer and divided by 2^32. Every engine
that has md5 gives the same value, so samples and splits are stable and can be
checked from SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def key_uniform(seed: int | str, *key: Column | str) -> Column:
    """u in [0, 1) from ``md5(f'{seed}:' || key)``; several key parts are joined by '|'."""
    parts = [F.col(k) if isinstance(k, str) else k for k in key]
    text = parts[0].cast("string") if len(parts) == 1 else F.concat_ws("|", *[p.cast("string") for p in parts])
    digest = F.md5(F.concat(F.lit(f"{seed}:"), text))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def key_split(seed: int | str, train_fraction: float, *key: Column | str) -> Column:
    """'train' when the key's uniform number is below ``train_fraction``, else 'test'."""
    return F.when(key_uniform(seed, *key) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))
