"""Incremental deduplication as a Structured Streaming job: transactions arriving as
Parquet files are merged into the deduplicated store as they land.

Every row that arrives counts, also when a load batch comes in several files or again.
Each commit of the store records the stream and the micro-batch it merged, so a
micro-batch replayed after a failure is not applied twice, and a merge that stopped
before its commit record is simply done again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyledger.schemas import TXN_SCHEMA
from tidyledger.sources.dedup_store import BATCH_COLUMN, DedupStore


def merge_delivery(store: DedupStore, rows: DataFrame, stream: str, number: int, batch_col: str = BATCH_COLUMN) -> bool:
    """Merge micro-batch ``number`` of ``stream`` unless the store already holds it; returns whether it was merged."""
    if number <= store.state().deliveries.get(stream, -1):
        return False
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One id per load batch in the micro-batch: bounded by the loads, not by rows.
        ids = [r[0] for r in rows.select(batch_col).distinct().collect()]
        if ids:
            store.merge(rows, ids, delivery=(stream, number))
        return bool(ids)
    finally:
        rows.unpersist()


def stream_id(spark: SparkSession, checkpoint_path: str) -> str:
    """The id that a streaming query keeps in its checkpoint across restarts."""
    return spark.read.text(f"{checkpoint_path}/metadata").select(F.get_json_object("value", "$.id")).first()[0]


def start_batch_merge(
    spark: SparkSession,
    source_path: str,
    store_root: str,
    checkpoint_path: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Merge transaction files arriving in ``source_path`` into the store at ``store_root``."""
    reader = spark.readStream.schema(TXN_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    store = DedupStore(spark, store_root)

    def merge(batch: DataFrame, epoch: int) -> None:
        merge_delivery(store, batch, stream_id(spark, checkpoint_path), epoch)

    writer = reader.parquet(source_path).writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(merge)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
