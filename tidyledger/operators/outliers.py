"""Interquartile-range fences and the two outlier filters built on them.

The cleaning job's filter negates the quartile gap: with ``d = q1 - q3`` it keeps
``amount < q1 - k*d`` or ``amount > q3 + k*d``.  For a positive gap the lower bound
lies above the upper one, so every non-missing amount passes; when ``q1 == q3``
the rows equal to ``q1`` are dropped.  ``outlier_filter_as_coded`` reproduces this
exactly; ``outlier_filter_drop`` is the intended filter that drops rows outside
``[q1 - k*iqr, q3 + k*iqr]``.  NULL and NaN amounts never pass either filter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.operators.statistics import not_nan

DEFAULT_MULTIPLIER = 1.5


@dataclass(frozen=True)
class Fences:
    q1: float | None
    q3: float | None
    iqr: float | None
    lower_as_coded: float | None
    upper_as_coded: float | None
    lower: float | None
    upper: float | None


def iqr_fences(q1: float | None, q3: float | None, multiplier: float = DEFAULT_MULTIPLIER) -> Fences:
    if q1 is None or q3 is None:
        return Fences(q1, q3, None, None, None, None, None)
    gap = q1 - q3  # negated interquartile range, as the job computes it
    iqr = q3 - q1
    return Fences(
        q1,
        q3,
        iqr,
        q1 - multiplier * gap,
        q3 + multiplier * gap,
        q1 - multiplier * iqr,
        q3 + multiplier * iqr,
    )


def outlier_filter_as_coded(df: DataFrame, fences: Fences, column: str = "amount") -> DataFrame:
    """Rows with ``x < lower_as_coded`` or ``x > upper_as_coded``; NULL and NaN drop."""
    if fences.lower_as_coded is None:
        return df.where(F.lit(False))
    x = F.col(column)
    keep = (x < F.lit(fences.lower_as_coded)) | (x > F.lit(fences.upper_as_coded))
    return df.where(not_nan(x) & keep)


def outlier_filter_drop(df: DataFrame, fences: Fences, column: str = "amount") -> DataFrame:
    """Rows with ``lower <= x <= upper`` (both inclusive); NULL and NaN drop."""
    if fences.lower is None:
        return df.where(F.lit(False))
    x = F.col(column)
    return df.where(not_nan(x) & (x >= F.lit(fences.lower)) & (x <= F.lit(fences.upper)))
