"""The removal alarm as a Structured Streaming job over arriving audit events.

Audit events arrive as files in a folder.  Each micro-batch extracts the removal
metric, adds it to the running sum of its UTC hour (state kept in the checkpoint)
and emits the hours it changed, in update mode, so an alarm is raised as soon as
an hour crosses the threshold rather than when the hour is closed.

Late events: the watermark trails the greatest event time seen in earlier
micro-batches by the allowed lateness plus one millisecond.  Spark drops an event
only when its hour's end is at or before the watermark in force when the event
arrives (the one of the previous micro-batch), so an event is ignored only when
its hour ended *more* than the allowed lateness before the greatest event time
received before it.  Hours whose end falls behind the watermark are evicted from
the state, so the state holds only the open hours.

Output: each micro-batch's updated hours are appended to a Parquet table under
``epoch=<batch id>``.  A micro-batch replayed after a failure recomputes the same
rows from the same checkpointed state, so a replay only repeats identical rows;
``latest_alarm_rows`` reads the newest row of every hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyledger.functions.audit import alarm_state
from tidyledger.operators.monitoring import ALARM_THRESHOLD, REMOVAL_GROUP, removal_metric
from tidyledger.schemas import AUDIT_SCHEMA

DEFAULT_LATENESS = "1 hour"
ALARM_ROW_SCHEMA = "window_start timestamp, window_end timestamp, removed bigint, state string"


def removal_alarm_updates(
    events: DataFrame,
    *,
    group: str = REMOVAL_GROUP,
    threshold: int = ALARM_THRESHOLD,
    lateness: str = DEFAULT_LATENESS,
) -> DataFrame:
    """Streaming hourly removal sums with their alarm state (``window_start``,
    ``window_end``, ``removed``, ``state``), for update output mode."""
    metric = removal_metric(events, group).where(F.col("event_time").isNotNull())
    # One extra millisecond makes the lateness bound strict: an hour ending exactly
    # ``lateness`` before the newest event is still accepted.
    hourly = (
        metric.withWatermark("event_time", f"{lateness} 1 millisecond")
        .groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(F.sum("removed").cast("bigint").alias("removed"))
    )
    return hourly.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "removed",
        alarm_state(F.col("removed"), threshold).alias("state"),
    )


def start_removal_alarm(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    **options,
) -> StreamingQuery:
    """Start the alarm over audit-event Parquet files arriving in ``source_path``.

    With ``available_now`` the query processes what has arrived and stops; otherwise
    it runs continuously, triggered every ``processing_time``.  Restarting with the
    same ``checkpoint_path`` resumes after the last committed micro-batch.
    """
    reader = spark.readStream.schema(AUDIT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = removal_alarm_updates(reader.parquet(source_path), **options)
    # An empty placeholder partition makes the output readable before the first
    # micro-batch has written anything; appending nothing leaves it unchanged later.
    spark.createDataFrame([], ALARM_ROW_SCHEMA).write.mode("append").parquet(f"{output_path}/epoch=-1")

    def write_epoch(batch: DataFrame, epoch: int) -> None:
        # A micro-batch updates only the hours its events fall in, a number bounded
        # by the time they span rather than by their count, so one file suffices; the
        # shuffle before it leaves the sums their own tasks.
        batch.repartition(1).write.mode("append").parquet(f"{output_path}/epoch={epoch}")

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(write_epoch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_alarm_rows(spark: SparkSession, output_path: str) -> DataFrame:
    """The newest emitted row of every hour: the alarm's current state per hour."""
    rows = spark.read.schema(f"{ALARM_ROW_SCHEMA}, epoch bigint").parquet(output_path)
    latest = rows.groupBy("window_start").agg(
        F.max_by(F.struct("window_end", "removed", "state"), F.col("epoch")).alias("r")
    )
    return latest.select("window_start", "r.window_end", "r.removed", "r.state")
