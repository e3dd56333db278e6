"""Null-, NaN- and infinity-aware column helpers.

Spark treats NaN as a value (``NaN > 0`` is true, ``avg`` propagates it), so
inputs convert NaN to NULL at the edge and the operators work with NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NULL where the value is NaN, the value otherwise."""
    x = _c(c)
    return F.when(~F.isnan(x), x)


def fill_non_finite(c: Column | str, value: float = 0.0) -> Column:
    """NULL, NaN and +infinity become ``value``; -infinity is kept."""
    x = _c(c)
    return F.when(x.isNull() | F.isnan(x) | (x == F.lit(float("inf"))), F.lit(value)).otherwise(x)


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, NULL when the divisor is zero or NULL."""
    return F.try_divide(num, den)


def row_mean(cols: list[Column]) -> Column:
    """Mean of the non-NULL values among ``cols``; NULL when all are NULL."""
    arr = F.array_compact(F.array(*cols))
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, F.size(arr).cast("double"))
