"""Reports over the audit log: the removal metric, hourly sums and the alarm.

Each function takes a session and a table folder and returns a DataFrame.  The
SQL constants state the same results over a table named ``audit_events``; the
test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyledger.operators import monitoring as mon
from tidyledger.operators.dedup import removal_counts
from tidyledger.sources.audit_log import append_audit_event
from tidyledger.sources.tables import read_audit_events

# Events of the removal group whose message is a JSON object with an integer removedDupes.
METRIC_CTE = """
metric AS (
  SELECT event_time, CAST(json_extract(message, '$.removedDupes') AS BIGINT) AS removed
  FROM audit_events
  WHERE log_group = 'DUPLICATE_REMOVAL' AND message IS NOT NULL AND json_valid(message)
    AND json_type(message) = 'OBJECT' AND json_type(message, '$.removedDupes') IN ('BIGINT', 'UBIGINT')
),
hourly AS (
  SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
         time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
         CAST(sum(removed) AS BIGINT) AS removed
  FROM metric GROUP BY 1
)"""

AUDIT_METRIC_EXTRACT_SQL = "WITH " + METRIC_CTE + "\nSELECT event_time, removed FROM metric"

HOURLY_REMOVALS_SQL = "WITH " + METRIC_CTE + "\nSELECT window_start, window_end, removed FROM hourly"

REMOVAL_ALARM_SQL = (
    "WITH " + METRIC_CTE + "\nSELECT window_start, window_end, removed, "
    "CASE WHEN removed > 600 THEN 'ALARM' ELSE 'OK' END AS state FROM hourly"
)

ALARM_STATE_CHANGES_SQL = (
    "WITH "
    + METRIC_CTE
    + """,
hours AS (
  SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 HOUR)) AS window_start FROM hourly
),
dense AS (
  SELECT h.window_start, coalesce(s.removed, 0) AS removed,
         CASE WHEN coalesce(s.removed, 0) > 600 THEN 'ALARM' ELSE 'OK' END AS state
  FROM hours h LEFT JOIN hourly s USING (window_start)
),
lagged AS (
  SELECT *, coalesce(lag(state) OVER (ORDER BY window_start), 'OK') AS previous_state FROM dense
)
SELECT window_start, CAST(removed AS BIGINT) AS removed, state, previous_state FROM lagged WHERE state <> previous_state"""
)

ROLLING_REMOVAL_ALARM_SQL = (
    "WITH "
    + METRIC_CTE
    + """,
times AS (SELECT event_time, CAST(sum(removed) AS BIGINT) AS removed FROM metric GROUP BY event_time),
rolling AS (
  SELECT event_time, removed, CAST(sum(removed) OVER (
    ORDER BY event_time RANGE BETWEEN INTERVAL 3599999999 MICROSECONDS PRECEDING AND CURRENT ROW
  ) AS BIGINT) AS removed_1h FROM times
)
SELECT *, CASE WHEN removed_1h > 600 THEN 'ALARM' ELSE 'OK' END AS state FROM rolling"""
)


# The audit table holds every event unchanged.
AUDIT_EVENTS_SQL = "SELECT log_group, log_stream, event_time, message, received_at FROM audit_events"


def log_removal_count(
    spark: SparkSession,
    txn: DataFrame,
    audit_path: str,
    group: str = mon.REMOVAL_GROUP,
    stream: str = mon.REMOVAL_STREAM,
) -> DataFrame:
    """Count the rows the as-coded deduplication removes from ``txn`` and append one
    event with that count to the audit table at ``audit_path``, also when it is 0.

    Returns the appended event (``log_group``, ``log_stream``, ``event_time``, ``message``).
    """
    removed = int(removal_counts(txn).first()["rows_removed"])
    return append_audit_event(spark, audit_path, removed, group, stream)


def audit_metric_extract(spark: SparkSession, root: str) -> DataFrame:
    """Per removal event: its time and the integer removal count from its message."""
    return mon.removal_metric(read_audit_events(spark, root))


def hourly_removals(spark: SparkSession, root: str) -> DataFrame:
    """Removal metric summed per UTC hour."""
    return mon.hourly_removals(mon.removal_metric(read_audit_events(spark, root)))


def removal_alarm(spark: SparkSession, root: str) -> DataFrame:
    """Hourly removal sums with the alarm state (threshold 600, strict)."""
    return mon.removal_alarm(mon.hourly_removals(mon.removal_metric(read_audit_events(spark, root))))


def alarm_state_changes(spark: SparkSession, root: str) -> DataFrame:
    """Hours where the alarm state changes, empty hours counting 0."""
    hourly = mon.hourly_removals(mon.removal_metric(read_audit_events(spark, root)))
    return mon.alarm_state_changes(hourly)


def rolling_removal_alarm(spark: SparkSession, root: str) -> DataFrame:
    """Removals in the hour up to each removal event, with the alarm state."""
    return mon.rolling_removals(mon.removal_metric(read_audit_events(spark, root)))
