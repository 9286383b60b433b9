"""Applying a user's own Python function to a column, Arrow-batched.

Built-in expressions are preferred everywhere; this is for logic a user writes
in Python. The function is wrapped in a pandas UDF, so values cross to Python
in Arrow batches rather than one row at a time, and NULL passes through
without calling the function.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def python_column(fn: Callable, return_type: str) -> Callable[[Column], Column]:
    """Turn ``fn(value) -> value`` into a Column function evaluated in Arrow batches."""

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        out = [None if v is None or (isinstance(v, float) and pd.isna(v)) else fn(v) for v in values]
        return pd.Series(out, dtype="object")

    return apply
