"""A clean transaction table that stays current while files of both feeds land in any order.

All rows of a business key belong to one user, and so does the user's own row.  So the
table is kept in buckets of users: a micro-batch works on the buckets of the users that it
names, whether it brings their transactions or their attributes, and leaves the others as
they are.  More buckets make each micro-batch touch less of the table.

Everything is written under the number of the micro-batch, and a commit names the valid
version of each bucket.  A micro-batch that is repeated after a failure starts from the
commit before it and replaces what it wrote, so nothing is lost, doubled or logged twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyledger.functions.audit import audit_message
from tidyledger.operators.dedup import deduplicate
from tidyledger.schemas import LANDED_TXN_SCHEMA, LANDED_USERS_SCHEMA, LANDING_SCHEMA, QUARANTINE_SCHEMA
from tidyledger.sources import landing
from tidyledger.sources.audit_log import write_audit_events
from tidyledger.streaming.merge import stream_id

COMMIT_SCHEMA = "bucket int, version bigint, removed bigint"
CLEAN_COLUMNS = [*LANDED_TXN_SCHEMA.fieldNames(), "credit_score", "age"]


class LandedCleanStore:
    """The tables of the job under ``root``: accepted rows of both feeds, the quarantine, clean rows and commits."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark, self.root, self.buckets = spark, root, buckets

    def _read(self, name: str, schema) -> DataFrame:
        fields = schema if isinstance(schema, str) else _fields(schema)
        return self.spark.read.schema(f"{fields}, batch bigint, part int").parquet(f"{self.root}/{name}")

    def _write(self, rows: DataFrame, name: str, number: int) -> None:
        """Write rows as those of one micro-batch, by bucket if they have a user."""
        rows = rows.withColumn("part", self._bucket() if "user_id" in rows.columns else F.lit(0))
        rows.repartition("part", F.rand(7)).write.mode("overwrite").partitionBy("part").parquet(f"{self.root}/{name}/batch={number}")

    def _bucket(self):
        return F.pmod(F.xxhash64("user_id"), F.lit(self.buckets)).cast("int")

    def commits(self, before: int | None = None) -> DataFrame:
        """The last commit, or the last one before a micro-batch: ``bucket, version, removed``."""
        done = self._read("commits", COMMIT_SCHEMA).where(F.lit(True) if before is None else F.col("batch") < before)
        last = done.agg(F.max("batch")).first()[0]
        return done.where(F.col("batch") == last).select("bucket", "version", "removed")

    def read(self) -> DataFrame:
        """The clean rows: of each bucket, those of its valid version."""
        valid = F.broadcast(self.commits().select(F.col("bucket").alias("part"), F.col("version").alias("batch")))
        clean = self._read("clean", f"{_fields(LANDED_TXN_SCHEMA)}, credit_score int, age int")
        return clean.join(valid, ["part", "batch"]).select(CLEAN_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", QUARANTINE_SCHEMA).drop("batch", "part")

    def merge(self, lines: DataFrame, number: int) -> int:
        """Bring the tables up to date with the lines of micro-batch ``number``; returns how many more rows are removed."""
        txn, users = landing.parse_transaction_lines(lines), landing.parse_user_lines(lines)
        self._write(landing.accepted_transactions(txn), "txn", number)
        self._write(landing.accepted_users(users), "users", number)
        self._write(landing.rejected_lines(txn).unionByName(landing.rejected_lines(users)), "quarantine", number)
        # A commit before the first micro-batch makes the tables readable.
        first = self.spark.range(self.buckets).select(F.col("id").cast("int").alias("bucket"), F.lit(-1).cast("bigint").alias("version"), F.lit(0).cast("bigint").alias("removed"))
        self._write(first, "commits", -1)
        before = {r.bucket: r for r in self.commits(number).collect()}  # one row for each bucket

        txn, users = (
            self._read(name, schema).where(F.col("batch") <= number) for name, schema in (("txn", LANDED_TXN_SCHEMA), ("users", LANDED_USERS_SCHEMA))
        )
        new = txn.where(F.col("batch") == number).select("part").union(users.where(F.col("batch") == number).select("part"))
        touched = [r.part for r in new.distinct().collect()]
        txn, users = (t.where(F.col("part").isin(touched) & F.col("user_id").isNotNull()) for t in (txn, users))
        kept = deduplicate(txn.drop("batch", "part")).join(users.select("user_id", "credit_score", "age"), "user_id")
        self._write(kept.select(CLEAN_COLUMNS), "clean", number)

        copies = users.groupBy("part", "user_id").agg(F.count("*").alias("copies"))
        joined = txn.groupBy("part", "user_id").agg(F.count("*").alias("n")).join(copies, ["part", "user_id"])
        removed = {r.part: r.n for r in joined.groupBy("part").agg(F.sum(F.col("n") * F.col("copies")).alias("n")).collect()}
        clean = self._read("clean", "user_id string").where(F.col("batch") == number)
        for r in clean.groupBy("part").count().collect():
            removed[r.part] -= r["count"]
        after = [(b, number, removed.get(b, 0)) if b in touched else (b, r.version, r.removed) for b, r in before.items()]
        self._write(self.spark.createDataFrame(after, COMMIT_SCHEMA), "commits", number)
        return sum(r[2] for r in after) - sum(r.removed for r in before.values())


def _fields(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)


def start_landed_clean(
    spark: SparkSession,
    source_path: str,
    store_root: str,
    audit_path: str,
    checkpoint_path: str,
    *,
    buckets: int = 16,
    log_group: str = "DUPLICATE_REMOVAL",
    log_stream: str = "Dupe_test",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the clean table at ``store_root`` current with landed lines arriving in ``source_path``.

    A transaction joins every accepted row of its user, whichever lands first.  Per user,
    amount and time the rows with the greatest transaction id stay, ties included.  The rows
    that each micro-batch removes are logged in the audit table at ``audit_path``.
    """
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    store = LandedCleanStore(spark, store_root, buckets)

    def merge(batch: DataFrame, number: int) -> None:
        removed = store.merge(batch, number)
        now = F.current_timestamp()
        event = spark.range(1).select(
            F.lit(log_group).alias("log_group"), F.lit(log_stream).alias("log_stream"), now.alias("event_time"),
            audit_message(F.lit(removed)).alias("message"), now.alias("received_at"),
        )
        write_audit_events(event, audit_path, f"{stream_id(spark, checkpoint_path)}-{number}")

    writer = reader.parquet(source_path).writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(merge)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
