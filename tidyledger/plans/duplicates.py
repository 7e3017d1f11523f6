"""Reports on duplicate transactions: ranking, removal, markers and reconciliation.

Each function takes a session and a table folder and returns a DataFrame.  The
SQL constants state the same results in plain SQL over a table named ``txn``
(window ranks, which are simple to state); the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyledger.functions.audit import audit_message as message_of
from tidyledger.operators import arrivals, dedup, validation
from tidyledger.session import new_work_path
from tidyledger.sources.dedup_store import merge_batches
from tidyledger.sources.tables import read_txn

# Rank of each row within its business key, greatest id first (NULL ids last).
RANKED_CTE = """
ranked AS (
  SELECT *, rank() OVER (PARTITION BY user_id, amount, ts ORDER BY transaction_id DESC NULLS LAST) AS dupe_rank,
         count(*) OVER (PARTITION BY user_id, amount, ts) AS group_rows
  FROM txn
)"""

DUPLICATE_RANK_SQL = "WITH " + RANKED_CTE + "\nSELECT * EXCLUDE (group_rows) FROM ranked"

DEDUPLICATE_SQL = "WITH " + RANKED_CTE + "\nSELECT * EXCLUDE (dupe_rank, group_rows) FROM ranked WHERE dupe_rank = 1"

REMOVED_DUPLICATE_COUNT_SQL = (
    "WITH "
    + RANKED_CTE
    + """
SELECT CAST(count(*) FILTER (WHERE dupe_rank = 1) AS BIGINT) AS rows_kept,
       CAST(count(*) FILTER (WHERE dupe_rank > 1) AS BIGINT) AS rows_removed
FROM ranked"""
)

AUDIT_MESSAGE_SQL = (
    "WITH "
    + RANKED_CTE
    + """
SELECT CAST(count(*) FILTER (WHERE dupe_rank > 1) AS BIGINT) AS removed,
       '{"removedDupes": ' || CAST(count(*) FILTER (WHERE dupe_rank > 1) AS VARCHAR) || '}' AS message
FROM ranked"""
)

MARKED_DUPLICATES_SQL = "SELECT * FROM txn WHERE contains(transaction_id, 'DUP')"

MARKED_DUPLICATES_PREFIX_SQL = "SELECT * FROM txn WHERE starts_with(transaction_id, 'DUP_')"

UNMARKED_RECORDS_SQL = "SELECT * FROM txn WHERE transaction_id IS NULL OR NOT starts_with(transaction_id, 'DUP_')"

DUPLICATE_ORIGIN_MATCH_SQL = """
SELECT m.transaction_id, m.user_id, m.amount, m.ts,
       (SELECT count(*) FROM txn o
         WHERE (o.transaction_id IS NULL OR NOT starts_with(o.transaction_id, 'DUP_'))
           AND o.user_id IS NOT DISTINCT FROM m.user_id AND o.amount IS NOT DISTINCT FROM m.amount
           AND o.ts IS NOT DISTINCT FROM m.ts) AS n_originals,
       (SELECT max(o.transaction_id) FROM txn o
         WHERE (o.transaction_id IS NULL OR NOT starts_with(o.transaction_id, 'DUP_'))
           AND o.user_id IS NOT DISTINCT FROM m.user_id AND o.amount IS NOT DISTINCT FROM m.amount
           AND o.ts IS NOT DISTINCT FROM m.ts) AS original_id
FROM txn m WHERE starts_with(m.transaction_id, 'DUP_')"""

DUPLICATE_GROUPS_SQL = """
SELECT user_id, amount, ts, count(*) AS n_rows FROM txn
WHERE transaction_id IS NULL OR NOT starts_with(transaction_id, 'DUP_')
GROUP BY user_id, amount, ts HAVING count(*) > 1"""

DEDUP_RECONCILIATION_SQL = (
    "WITH "
    + RANKED_CTE
    + """,
c AS (
  SELECT count(*) FILTER (WHERE starts_with(transaction_id, 'DUP_')) AS marked,
         count(*) FILTER (WHERE transaction_id IS NULL OR NOT starts_with(transaction_id, 'DUP_')) AS valid,
         count(*) FILTER (WHERE dupe_rank > 1) AS removed,
         count(*) FILTER (WHERE dupe_rank = 1) AS clean
  FROM ranked
)
SELECT marked, valid, removed, clean, marked = removed AS marked_equals_removed, valid = clean AS valid_equals_clean FROM c"""
)

DEDUP_SURVIVOR_ANOMALIES_SQL = (
    "WITH "
    + RANKED_CTE
    + """,
g AS (
  SELECT user_id, amount, ts, max(group_rows) AS n_rows,
         count(*) FILTER (WHERE dupe_rank = 1) AS n_survivors,
         max(transaction_id) FILTER (WHERE dupe_rank = 1) AS survivor_id
  FROM ranked GROUP BY user_id, amount, ts
)
SELECT user_id, amount, ts, n_rows, n_survivors, survivor_id,
       coalesce(starts_with(survivor_id, 'DUP_'), false) AS survivor_marked
FROM g WHERE coalesce(starts_with(survivor_id, 'DUP_'), false) OR n_survivors >= 2"""
)

USER_REMOVAL_COUNTS_SQL = (
    "WITH "
    + RANKED_CTE
    + """
SELECT user_id, count(*) AS rows_total, count(*) FILTER (WHERE dupe_rank > 1) AS rows_removed
FROM ranked GROUP BY user_id HAVING count(*) FILTER (WHERE dupe_rank > 1) > 0"""
)

HOURLY_REMOVALS_BY_TXN_TIME_SQL = (
    "WITH "
    + RANKED_CTE
    + """
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, count(*) AS removed,
       CASE WHEN count(*) > 600 THEN 'ALARM' ELSE 'OK' END AS state
FROM ranked WHERE dupe_rank > 1 GROUP BY 1"""
)

DUPLICATE_CAUSE_PROFILE_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, amount, ts
                               ORDER BY ingested_at, transaction_id, channel NULLS LAST) AS arrival,
         min(ingested_at) OVER (PARTITION BY user_id, amount, ts) AS first_at
  FROM txn
)
SELECT channel, CAST((epoch_us(ingested_at) - epoch_us(first_at)) // 3600000000 AS BIGINT) AS delay_hours,
       count(*) AS repeats, count(*) FILTER (WHERE starts_with(transaction_id, 'DUP_')) AS marked
FROM r WHERE arrival > 1 GROUP BY 1, 2"""

REPEATED_PAYMENTS_SQL = """
WITH e AS (
  SELECT user_id, amount, ts, max(transaction_id) AS transaction_id FROM txn
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
  GROUP BY user_id, amount, ts
),
p AS (
  SELECT *, lag(ts) OVER w AS previous_ts, lag(transaction_id) OVER w AS previous_id
  FROM e WINDOW w AS (PARTITION BY user_id, amount ORDER BY ts)
)
SELECT *, (epoch_us(ts) - epoch_us(previous_ts)) / 1e6 AS gap_seconds
FROM p WHERE epoch_us(ts) - epoch_us(previous_ts) <= 300000000"""

BATCH_DEDUP_AUDIT_SQL = """
WITH r AS (
  SELECT batch_id,
         rank() OVER (PARTITION BY batch_id, user_id, amount, ts ORDER BY transaction_id DESC NULLS LAST) AS rk
  FROM txn
)
SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE rk > 1) AS removed,
       '{"removedDupes": ' || CAST(count(*) FILTER (WHERE rk > 1) AS VARCHAR) || '}' AS message
FROM r GROUP BY batch_id"""

DEDUPLICATE_SINGLE_KEYS_SQL = """
SELECT user_id, amount, ts,
       coalesce(max(transaction_id) FILTER (WHERE transaction_id IS NULL OR NOT starts_with(transaction_id, 'DUP_')),
                max(transaction_id)) AS transaction_id
FROM txn GROUP BY user_id, amount, ts"""


def duplicate_rank(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction with its rank within its business key (greatest id first)."""
    return dedup.duplicate_rank(read_txn(spark, root))


def deduplicate(spark: SparkSession, root: str) -> DataFrame:
    """Transactions kept by the as-coded deduplication (greatest id per key, ties kept)."""
    return dedup.deduplicate(read_txn(spark, root))


def deduplicate_single(spark: SparkSession, root: str) -> DataFrame:
    """Exactly one transaction per business key, preferring an unmarked id."""
    return dedup.deduplicate_single(read_txn(spark, root))


def removed_duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept and removed by the as-coded deduplication."""
    return dedup.removal_counts(read_txn(spark, root))


def audit_message(spark: SparkSession, root: str) -> DataFrame:
    """The removal count and the JSON message the deduplication step logs."""
    counts = dedup.removal_counts(read_txn(spark, root))
    return counts.select(F.col("rows_removed").alias("removed"), message_of(F.col("rows_removed")).alias("message"))


def marked_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose id contains ``DUP`` anywhere."""
    return validation.marked_duplicates(read_txn(spark, root), mode="substring")


def marked_duplicates_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose id starts with ``DUP_``."""
    return validation.marked_duplicates(read_txn(spark, root), mode="prefix")


def unmarked_records(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose id lacks the ``DUP_`` prefix."""
    return validation.unmarked_records(read_txn(spark, root))


def duplicate_origin_match(spark: SparkSession, root: str) -> DataFrame:
    """For each marked transaction, the number of unmarked originals and the greatest original id."""
    return validation.duplicate_origin_match(read_txn(spark, root))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Business keys repeated among unmarked transactions."""
    return validation.duplicate_groups(read_txn(spark, root))


def dedup_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Marked and valid counts against removed and clean counts, with two checks."""
    return validation.dedup_reconciliation(read_txn(spark, root))


def dedup_survivor_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Keys where deduplication keeps a marked copy or several rows."""
    return validation.dedup_survivor_anomalies(read_txn(spark, root))


def user_removal_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per user, all transactions and those deduplication removes."""
    return validation.user_removal_counts(read_txn(spark, root))


def hourly_removals_by_txn_time(spark: SparkSession, root: str) -> DataFrame:
    """Removed duplicates per UTC hour of transaction time, with the alarm state."""
    return validation.removals_by_key_hour(read_txn(spark, root))


def batch_dedup_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per load batch cleaned alone: rows, removed rows and the audit message."""
    return validation.batch_dedup_audit(read_txn(spark, root))


def duplicate_cause_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many repeats each channel delivers, by hours after the first arrival."""
    return arrivals.duplicate_causes(read_txn(spark, root))


def repeated_payments(spark: SparkSession, root: str) -> DataFrame:
    """The same user and amount again within five minutes, as after a network retry."""
    return arrivals.repeated_payments(read_txn(spark, root))


def dedup_merge_batches(spark: SparkSession, root: str) -> DataFrame:
    """Merge every load batch into a fresh deduplicated store, at least a week of hourly
    batches per commit, and return the stored rows (equal to deduplicating all transactions)."""
    store_root = f"{new_work_path(spark, 'dedup_merge_batches')}/store"
    return merge_batches(spark, read_txn(spark, root), store_root).read()


def dedup_store_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge every load batch into a fresh deduplicated store and report, per commit, the
    batches it applied and the days it rewrote: the store's copy-on-write amplification."""
    store_root = f"{new_work_path(spark, 'dedup_store_history')}/store"
    return merge_batches(spark, read_txn(spark, root), store_root).history()
