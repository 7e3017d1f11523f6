"""Checks that reconcile duplicate markers with what deduplication removes.

Marked rows carry the ``DUP_`` prefix in their id; valid rows are all others.
The checks answer: does each marked copy have exactly one original, are the
valid rows free of duplicate keys, does deduplication remove exactly the marked
rows, and where does the as-coded rule keep a marked copy or several rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.functions.audit import alarm_state, audit_message
from tidyledger.functions.markers import is_marked, is_unmarked
from tidyledger.functions.time import hour_start
from tidyledger.operators.dedup import BUSINESS_KEY, ID_COLUMN, _fresh, key_survivor_stats


def marked_duplicates(df: DataFrame, id_col: str = ID_COLUMN, mode: str = "substring") -> DataFrame:
    """Rows whose id carries the marker: ``mode`` 'substring' (``DUP`` anywhere) or 'prefix' (``DUP_``)."""
    return df.where(is_marked(id_col, mode))


def unmarked_records(df: DataFrame, id_col: str = ID_COLUMN) -> DataFrame:
    """Rows whose id lacks the ``DUP_`` prefix; a NULL id counts as unmarked."""
    return df.where(is_unmarked(id_col))


def duplicate_origin_match(df: DataFrame, keys=BUSINESS_KEY, id_col: str = ID_COLUMN) -> DataFrame:
    """One row per marked row: its id and key, ``n_originals`` (unmarked rows with the
    same key, repeats counted) and ``original_id`` (the greatest of them)."""
    originals = (
        df.where(is_unmarked(id_col))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_originals"), F.max(id_col).alias("original_id"))
    )
    renamed = {k: _fresh(df, f"o{i}") for i, k in enumerate(keys)}
    right = originals.select(*[F.col(k).alias(renamed[k]) for k in keys], "n_originals", "original_id")
    marked = df.where(is_marked(id_col, "prefix")).select(id_col, *keys)
    cond = [marked[k].eqNullSafe(right[renamed[k]]) for k in keys]
    return marked.join(right, cond, "left").select(
        id_col,
        *keys,
        F.coalesce(F.col("n_originals"), F.lit(0)).cast("bigint").alias("n_originals"),
        F.col("original_id"),
    )


def duplicate_groups(df: DataFrame, keys=BUSINESS_KEY, id_col: str = ID_COLUMN) -> DataFrame:
    """Keys occurring more than once among the unmarked rows, with ``n_rows``."""
    return (
        df.where(is_unmarked(id_col))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def dedup_reconciliation(df: DataFrame, keys=BUSINESS_KEY, id_col: str = ID_COLUMN) -> DataFrame:
    """One row: ``marked``, ``valid``, ``removed``, ``clean`` and the two checks
    ``marked_equals_removed`` and ``valid_equals_clean``."""
    stats = key_survivor_stats(df, keys, id_col)
    totals = stats.agg(
        F.coalesce(F.sum("n_marked"), F.lit(0)).alias("marked"),
        F.coalesce(F.sum(F.col("n_rows") - F.col("n_marked")), F.lit(0)).alias("valid"),
        F.coalesce(F.sum(F.col("n_rows") - F.col("n_kept")), F.lit(0)).alias("removed"),
        F.coalesce(F.sum("n_kept"), F.lit(0)).alias("clean"),
    )
    return totals.select(
        *[F.col(c).cast("bigint").alias(c) for c in ("marked", "valid", "removed", "clean")],
        (F.col("marked") == F.col("removed")).alias("marked_equals_removed"),
        (F.col("valid") == F.col("clean")).alias("valid_equals_clean"),
    )


def dedup_survivor_anomalies(df: DataFrame, keys=BUSINESS_KEY, id_col: str = ID_COLUMN) -> DataFrame:
    """Keys where the surviving id is marked or more than one row survives."""
    stats = key_survivor_stats(df, keys, id_col)
    marked = F.coalesce(is_marked(F.col("survivor_id"), "prefix"), F.lit(False))
    return stats.where(marked | (F.col("n_kept") >= 2)).select(
        *keys,
        "n_rows",
        F.col("n_kept").alias("n_survivors"),
        "survivor_id",
        marked.alias("survivor_marked"),
    )


def user_removal_counts(df: DataFrame, keys=BUSINESS_KEY, id_col: str = ID_COLUMN, user_col: str = "user_id") -> DataFrame:
    """Per user with at least one removed row: ``rows_total`` and ``rows_removed``."""
    stats = key_survivor_stats(df, keys, id_col)
    return (
        stats.groupBy(user_col)
        .agg(
            F.sum("n_rows").cast("bigint").alias("rows_total"),
            F.sum(F.col("n_rows") - F.col("n_kept")).cast("bigint").alias("rows_removed"),
        )
        .where(F.col("rows_removed") > 0)
    )


def removals_by_key_hour(
    df: DataFrame, keys=BUSINESS_KEY, id_col: str = ID_COLUMN, time_col: str = "ts", threshold: int = 600
) -> DataFrame:
    """Removed rows per UTC hour of the key's time column, with an alarm state.

    The time column is part of the key, so every removed row's hour is known from
    its key; removed rows with a NULL time form one row with a NULL hour.
    """
    stats = key_survivor_stats(df, keys, id_col).where(F.col("n_rows") > F.col("n_kept"))
    hour = hour_start(F.col(time_col))
    return (
        stats.groupBy(hour.alias("window_start"))
        .agg(F.sum(F.col("n_rows") - F.col("n_kept")).cast("bigint").alias("removed"))
        .select("window_start", "removed", alarm_state(F.col("removed"), threshold).alias("state"))
    )


def batch_dedup_audit(
    df: DataFrame, keys=BUSINESS_KEY, id_col: str = ID_COLUMN, batch_col: str = "batch_id"
) -> DataFrame:
    """Per load batch, deduplicated alone: ``rows``, ``removed`` and the audit ``message``."""
    stats = key_survivor_stats(df, (batch_col, *keys), id_col)
    return (
        stats.groupBy(batch_col)
        .agg(
            F.sum("n_rows").cast("bigint").alias("rows"),
            F.sum(F.col("n_rows") - F.col("n_kept")).cast("bigint").alias("removed"),
        )
        .select(batch_col, "rows", "removed", audit_message(F.col("removed")).alias("message"))
    )
