"""Reports on how users, turnover and amounts develop; each is a function of ``(spark, table_folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyledger.operators import trends
from tidyledger.session import new_work_path
from tidyledger.sources import batch_summaries
from tidyledger.sources.tables import read_txn, read_users

ACTIVE_USERS_SQL = """
WITH seen AS (
  SELECT DISTINCT user_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM txn
  WHERE ts IS NOT NULL AND user_id IN (SELECT user_id FROM txn_users)
), firsts AS (SELECT user_id, min(day) AS day FROM seen GROUP BY user_id)
SELECT d.day,
  count(DISTINCT s.user_id) FILTER (s.day = d.day) AS users_1d,
  count(DISTINCT s.user_id) FILTER (s.day > d.day - 7) AS users_7d,
  count(DISTINCT s.user_id) AS users_30d,
  (SELECT count(*) FROM firsts f WHERE f.day = d.day) AS new_users
FROM (SELECT DISTINCT day FROM seen) d JOIN seen s ON s.day BETWEEN d.day - 29 AND d.day
GROUP BY d.day
"""


def active_users(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly active users, and new ones, for each day."""
    return trends.active_users(read_txn(spark, root), read_users(spark, root))


DAILY_RESTATEMENTS_SQL = """
WITH purchases AS (
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, upper(currency) AS currency, amount,
    greatest(CAST(min(ingested_at) AT TIME ZONE 'UTC' AS DATE) - CAST(ts AT TIME ZONE 'UTC' AS DATE), 0) AS days_after
  FROM txn WHERE ts IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
  GROUP BY user_id, amount, ts, upper(currency)
)
SELECT a.day, a.currency, a.days_after, count(*) FILTER (b.days_after = a.days_after) AS added,
  count(*) AS purchases, round(sum(b.amount), 2) AS amount_total
FROM (SELECT DISTINCT day, currency, days_after FROM purchases) a
JOIN purchases b ON a.day = b.day AND a.currency IS NOT DISTINCT FROM b.currency AND b.days_after <= a.days_after
GROUP BY ALL
"""


def daily_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each day's purchases and turnover change as late transactions arrive."""
    return trends.daily_restatements(read_txn(spark, root))


def quartile_history(spark: SparkSession, root: str) -> DataFrame:
    """The amount quartiles after each load batch, from summaries stored per batch."""
    path = f"{new_work_path(spark, 'quartile_history')}/summaries"
    batch_summaries.add_batches(read_txn(spark, root), path)
    return batch_summaries.quartile_history(batch_summaries.stored_summaries(spark, path))
