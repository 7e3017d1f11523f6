"""Derived columns: the amount category and the z-score of the amount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.operators.statistics import not_nan

# Category labels, lowest band first: at most q1, at most q2, above q2.
CATEGORY_LABELS = ("Low", "Medium", "High")


def quantile_category(
    df: DataFrame,
    q1: float | None,
    q2: float | None,
    column: str = "amount",
    output: str = "category",
    labels=CATEGORY_LABELS,
) -> DataFrame:
    """Add ``output``: ``Low`` when x <= q1, else ``Medium`` when x <= q2, else ``High``.

    Bounds are inclusive and q3 plays no part.  NULL and NaN amounts get NULL.
    """
    x = F.col(column)
    if q1 is None or q2 is None:
        category = F.lit(None).cast("string")
    else:
        category = (
            F.when(~not_nan(x), F.lit(None).cast("string"))
            .when(x <= F.lit(q1), labels[0])
            .when(x <= F.lit(q2), labels[1])
            .otherwise(labels[2])
        )
    return df.withColumn(output, category)


def zscore_normalize(
    df: DataFrame,
    mean: float | None,
    stddev: float | None,
    column: str = "amount",
    output: str = "amount_normalized",
) -> DataFrame:
    """Add ``output = (x - mean) / stddev``; NULL for NULL or NaN x, or when stddev is NULL or 0."""
    x = F.col(column)
    if mean is None or stddev is None or stddev == 0:
        z = F.lit(None).cast("double")
    else:
        z = F.when(not_nan(x), (x - F.lit(mean)) / F.lit(stddev))
    return df.withColumn(output, z)
