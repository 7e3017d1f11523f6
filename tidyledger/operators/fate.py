"""What becomes of each transaction in the cleaning job, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyledger.functions.markers import is_unmarked
from tidyledger.operators.dedup import BUSINESS_KEY
from tidyledger.operators.outliers import Fences
from tidyledger.operators.statistics import not_nan


def transaction_fate(txn: DataFrame, users: DataFrame, fences: Fences) -> DataFrame:
    """Each row's fate under the rules as coded (``fate``) and as intended (``intended_fate``).

    The fate is the first that applies of ``no_amount``, ``outlier``, ``no_user``, ``duplicate``
    and ``kept``.  The last two come with the id that was kept for the row's business key.

    All rows of a key share their amount and user, so they pass the earlier steps together
    or not at all, and the kept ids are plain maxima per key, combined before the shuffle.
    As intended, one row stays even among rows with the same id, so rows are numbered
    first and kept in the checkpoint folder (``spark.checkpoint.dir``), where numbers last.
    """
    rows = txn.select("transaction_id", *BUSINESS_KEY, F.monotonically_increasing_id().alias("row")).checkpoint()
    known = users.where("user_id is not null").select("user_id").distinct().withColumn("known", F.lit(True))
    amount = F.col("amount")
    order = F.struct(is_unmarked("transaction_id").alias("unmarked"), "transaction_id", "row")
    kept = (
        rows.where(not_nan(amount) & F.col("user_id").isNotNull())
        .groupBy(*BUSINESS_KEY)
        .agg(F.max("transaction_id").alias("best_id"), F.max(order).alias("best"))
        .withColumnsRenamed({k: f"kept_{k}" for k in BUSINESS_KEY})
    )
    same_key = (F.col("user_id") == F.col("kept_user_id")) & (amount == F.col("kept_amount")) & F.col("ts").eqNullSafe(F.col("kept_ts"))
    traced = rows.join(known, "user_id", "left").join(kept, same_key, "left")

    def fate(passes: Column, stays: Column) -> Column:
        lost = F.when(~not_nan(amount), "no_amount").when(~passes, "outlier").when(F.isnull("known"), "no_user")
        return lost.when(stays, "kept").otherwise("duplicate")

    as_coded = (amount < F.lit(fences.lower_as_coded)) | (amount > F.lit(fences.upper_as_coded))
    traced = traced.withColumns(
        {
            "fate": fate(as_coded, F.col("transaction_id").eqNullSafe(F.col("best_id"))),
            "intended_fate": fate(amount.between(fences.lower, fences.upper), F.col("row") == F.col("best.row")),
        }
    )
    reached = {f: F.col(f).isin("kept", "duplicate") for f in ("fate", "intended_fate")}
    return traced.select(
        "transaction_id",
        *BUSINESS_KEY,
        "fate",
        F.when(reached["fate"], F.col("best_id")).alias("kept_id"),
        "intended_fate",
        F.when(reached["intended_fate"], F.col("best.transaction_id")).alias("intended_kept_id"),
    )
