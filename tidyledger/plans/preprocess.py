"""The preprocessing stage: quartiles, outlier filter, category, z-score and user join.

Statistics are taken in the order the cleaning job defines: quartiles over all
transactions, mean and spread over the rows that pass the outlier filter, both
before the user join and before deduplication.

Layout options reproduce the job's five physical variants, which all return the
same rows:

* ``range_partitions``: split transactions into that many ascending amount ranges
  before the filter (the ``partitioned`` variant uses 3).  On large tables each range
  is read by several tasks.
* ``hold_filtered``: persist the filtered rows (memory, spilling to disk) for the
  statistics pass and the output, released by ``PreprocessResult.release``.
* ``join_strategy``: ``"auto"`` (planner and adaptive execution decide from sizes),
  ``"broadcast"`` (size-checked replication of the user table) or ``"shuffle"``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.operators.enrich import enrich_with_users
from tidyledger.operators.features import quantile_category, zscore_normalize
from tidyledger.operators.layout import range_partition
from tidyledger.operators.outliers import Fences, iqr_fences, outlier_filter_as_coded, outlier_filter_drop
from tidyledger.operators.quantiles import Quantiles, exact_quantiles
from tidyledger.operators.statistics import Moments, moments

VARIANTS = {
    "basic": {},
    "cached": {"hold_filtered": True},
    "broadcast": {"join_strategy": "broadcast"},
    "partitioned": {"range_partitions": 3},
    "combined": {"range_partitions": 3, "hold_filtered": True, "join_strategy": "broadcast"},
}


@dataclass
class PreprocessResult:
    frame: DataFrame  # featured rows joined to their users
    quartiles: Quantiles
    fences: Fences
    moments: Moments
    filtered: DataFrame  # rows passing the outlier filter
    featured: DataFrame  # filtered rows with category and z-score, before the user join
    users: DataFrame
    join_strategy: str = "auto"
    held: list = field(default_factory=list)

    def release(self) -> None:
        """Release rows persisted for reuse."""
        for df in self.held:
            df.unpersist()
        self.held.clear()

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        self.release()
        return False


def keeps_every_valid_value(quartiles: Quantiles, fences: Fences, outliers: str) -> bool:
    """Whether the outlier filter keeps every non-NULL, non-NaN amount.

    As coded, a positive quartile gap puts the lower bound above the upper one, so
    every amount passes (each is below the lower bound or, failing that, above the
    upper one); with no gap the amounts equal to q1 fail.  The test is made on the
    bounds the filter uses, so rounding cannot make it wrong.  The intended filter
    keeps everything when the extremes lie inside the fences.
    """
    if quartiles.n == 0:
        return False
    if outliers == "as_coded":
        return fences.lower_as_coded > fences.upper_as_coded
    e = quartiles.extras
    return fences.lower <= e["min"] and e["max"] <= fences.upper


def filter_amounts(
    txn: DataFrame,
    outliers: str = "as_coded",
    amount_col: str = "amount",
    *,
    range_partitions: int | None = None,
    hold_filtered: bool = False,
):
    """Quartiles, fences, the filtered rows and the mean and spread of their amounts.

    Returns ``(quartiles, fences, filtered, moments, held)``, ``held`` listing the
    frames persisted for reuse.  The mean and spread of all valid amounts are taken
    in the quartiles' first pass; when the filter keeps every valid amount they are
    the kept rows' statistics and no further pass is made.
    """
    x = F.col("x")
    quartiles = exact_quantiles(
        txn,
        amount_col,
        (0.25, 0.5, 0.75),
        extra_aggregates={"mean": F.avg(x), "stddev": F.stddev_samp(x), "min": F.min(x), "max": F.max(x)},
    )
    fences = iqr_fences(quartiles[0], quartiles[2])
    rows = range_partition(txn, range_partitions, amount_col, rows=quartiles.n) if range_partitions else txn
    if outliers == "as_coded":
        filtered = outlier_filter_as_coded(rows, fences, amount_col)
    elif outliers == "drop":
        filtered = outlier_filter_drop(rows, fences, amount_col)
    else:
        raise ValueError(f"unknown outlier rule {outliers!r}")
    held = []
    if hold_filtered:
        filtered = filtered.persist(StorageLevel.MEMORY_AND_DISK)
        held.append(filtered)
    if not hold_filtered and keeps_every_valid_value(quartiles, fences, outliers):
        e = quartiles.extras
        stats = Moments(quartiles.n, e["mean"], e["stddev"] if quartiles.n >= 2 else None)
    else:
        stats = moments(filtered, amount_col)
    return quartiles, fences, filtered, stats, held


def preprocess(
    txn: DataFrame,
    users: DataFrame,
    *,
    outliers: str = "as_coded",
    range_partitions: int | None = None,
    hold_filtered: bool = False,
    join_strategy: str = "auto",
    amount_col: str = "amount",
) -> PreprocessResult:
    """Filter, categorize and normalize transaction amounts, then join user attributes.

    ``outliers`` is ``"as_coded"`` (the job's negated-gap filter, which normally
    drops only missing amounts) or ``"drop"`` (rows outside the 1.5-IQR fences).
    """
    quartiles, fences, filtered, stats, held = filter_amounts(
        txn, outliers, amount_col, range_partitions=range_partitions, hold_filtered=hold_filtered
    )
    featured = quantile_category(filtered, quartiles[0], quartiles[1], amount_col)
    featured = zscore_normalize(featured, stats.mean, stats.stddev, amount_col)
    out = enrich_with_users(featured, users, strategy=join_strategy)
    return PreprocessResult(out, quartiles, fences, stats, filtered, featured, users, join_strategy, held)


def preprocess_variant(txn: DataFrame, users: DataFrame, variant: str, **options) -> PreprocessResult:
    """``preprocess`` with the layout options of one named variant."""
    return preprocess(txn, users, **{**VARIANTS[variant], **options})
