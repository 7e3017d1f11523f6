"""Scalar statistics of a numeric column, computed in one aggregate pass.

The results are small and bounded (a handful of numbers), so they are returned to
the driver and applied to the rows as literals: a literal bound becomes a filter
that Catalyst pushes into the Parquet scan, and a literal mean and spread keep the
derived columns inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyledger.operators.quantiles import exact_quantiles


@dataclass(frozen=True)
class Moments:
    n: int
    mean: float | None
    stddev: float | None  # sample standard deviation (divisor n - 1); None when n < 2


def not_nan(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x)


def moments(df: DataFrame, column: str) -> Moments:
    """Count, mean and sample standard deviation of the non-NULL, non-NaN values."""
    x = F.col(column)
    row = (
        df.select(x.alias("x"))
        .where(not_nan(x))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("x").alias("mean"),
            F.stddev_samp("x").alias("stddev"),
        )
        .first()
    )
    n = int(row["n"])
    stddev = row["stddev"] if n >= 2 else None
    return Moments(n, row["mean"], stddev)


def distribution_profile(df: DataFrame, column: str) -> DataFrame:
    """One row: extremes, mean, sample stddev, exact quartiles and ``n`` of the valid values.

    The extremes, mean and spread are taken in the first pass of the quartile
    search, so the profile costs the quartiles' passes and no more.
    """
    x = F.col("x")
    q = exact_quantiles(
        df,
        column,
        (0.25, 0.5, 0.75),
        extra_aggregates={"max": F.max(x), "min": F.min(x), "mean": F.avg(x), "stddev": F.stddev_samp(x)},
    )
    e = q.extras
    row = (e["max"], e["min"], e["mean"], e["stddev"] if q.n >= 2 else None, *q.values, q.n)
    return df.sparkSession.createDataFrame(
        [row],
        "max_amount double, min_amount double, mean double, stddev double, q1 double, q2 double, q3 double, n bigint",
    )


def normalization_check(df: DataFrame, column: str = "amount_normalized") -> DataFrame:
    """Mean and sample stddev of the non-NULL z-scores, rounded half away from zero to 2 decimals."""
    z = F.col(column)
    return (
        df.select(z.alias("z"))
        .where(z.isNotNull())
        .agg(F.avg("z").alias("m"), F.stddev_samp("z").alias("s"), F.count(F.lit(1)).alias("n"))
        .select(
            F.round("m", 2).alias("z_mean"),
            F.round(F.when(F.col("n") >= 2, F.col("s")), 2).alias("z_stddev"),
        )
    )
