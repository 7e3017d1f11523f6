"""A stored, always-deduplicated transaction table that load batches are merged into.

The store keeps, per business key ``(user_id, amount, ts)``, the rows with the
greatest transaction id seen so far (ties kept), exactly as ``deduplicate`` would
over everything merged.  Because that rule is associative and commutative, the
store after any set of merged batches equals deduplicating all their rows,
whatever the order in which they were merged.

Layout
------
``<root>/data/version=<v>/day=<d>/``
    Rows of one UTC day of ``ts`` (``day`` counts days since the epoch; NULL for
    a NULL ``ts``).  The business key contains ``ts``, so all rows of a key share
    one day partition and a merge rewrites only the days its batches touch.
    Transactions arrive roughly in time order, so a batch touches its own day
    plus the few days its late rows belong to.
``<root>/commits/``
    One record file per merge: its commit number, the version it wrote, the
    batches it applied and the days it rewrote.

A merge writes its days under a fresh version folder, then appends its commit
record.  Readers and later merges consider only versions named by a commit
record, taking for each day the one of the latest commit, so a merge that
stopped before its commit record leaves the store as it was and its batches are
applied again on the next run.  ``merge_batches`` never applies a recorded batch twice,
and a stream never merges a recorded micro-batch twice.  Rows without a load batch form
a batch of their own.

Copy-on-write has a cost: a late row rewrites its whole day.  Merging many load
batches per commit amortises that rewrite, so commits of a long backlog grow with the
store (``commit_groups``).  A merge writes
one day's rows from few tasks, so the number of files follows the size of the data.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyledger.functions.time import MICROS_PER_DAY
from tidyledger.operators.dedup import BUSINESS_KEY, ID_COLUMN, keep_survivors, survivor_ids
from tidyledger.schemas import TXN_SCHEMA

BATCH_COLUMN = "batch_id"
WEEK = 7 * 24  # hourly load batches
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("kind", T.StringType()),  # 'batch', 'day' or 'delivery'
        T.StructField("value", T.LongType()),  # the batch id, the day index or the micro-batch number
        T.StructField("commit", T.LongType()),
        T.StructField("stream", T.StringType()),  # the stream a delivery came from
    ]
)


@dataclass(frozen=True)
class StoreState:
    last_commit: int  # -1 for an empty store
    applied_batches: frozenset
    day_versions: dict  # day index (or None) -> version folder name
    deliveries: dict  # stream id -> last micro-batch merged


def day_index(ts_col: str = "ts"):
    """Days since the epoch of the key's time (UTC); NULL for a NULL time."""
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(MICROS_PER_DAY)).cast("bigint")


def merged_rows(stored: DataFrame | None, rows: DataFrame, keys=BUSINESS_KEY, id_col: str = ID_COLUMN) -> DataFrame:
    """``rows`` and the ``stored`` ones, deduplicated as ``deduplicate`` does.

    Each key has one greatest id, so that side of the join is evenly spread and can be
    hashed.  Sorting both sides would spill whole rows to disk in every commit.
    """
    everything = rows if stored is None else stored.unionByName(rows)
    best = survivor_ids(everything, keys, id_col).hint("shuffle_hash")
    return keep_survivors(everything, best, keys, id_col)


class DedupStore:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType = TXN_SCHEMA):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._opened = False

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    def _commit_records(self) -> DataFrame:
        if not self._opened:
            # Appending no rows creates the commit folder of a new store and leaves an
            # existing one unchanged, so reading it never meets a missing path.
            self.spark.createDataFrame([], COMMIT_SCHEMA).write.mode("append").parquet(self.commits_path)
            self._opened = True
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)

    def state(self) -> StoreState:
        """Applied batches and the current version of every day.

        Both are bounded by the number of load batches and of days in the data,
        not by the number of rows.
        """
        # One row per load batch, per day and per stream.
        delivery = F.col("kind") == "delivery"
        latest = (
            self._commit_records()
            .groupBy("kind", "stream", F.when(~delivery, F.col("value")).alias("value"))
            .agg(
                F.max("commit").alias("commit"),
                F.max_by("version", "commit").alias("version"),
                F.max(F.when(delivery, F.col("value"))).alias("last"),
            )
            .collect()
        )
        return StoreState(
            max((int(r["commit"]) for r in latest), default=-1),
            frozenset(r["value"] for r in latest if r["kind"] == "batch"),
            {r["value"]: r["version"] for r in latest if r["kind"] == "day"},
            {r["stream"]: r["last"] for r in latest if r["kind"] == "delivery"},
        )

    def history(self) -> DataFrame:
        """One row per commit: ``commit``, ``version``, the load batches it applied
        (``n_batches``, ``first_batch``, ``last_batch``) and ``days_rewritten``."""
        records = self._commit_records()
        batch = F.col("kind") == "batch"
        return records.groupBy("commit", "version").agg(
            F.count_if(batch).alias("n_batches"),
            F.min(F.when(batch, F.col("value"))).alias("first_batch"),
            F.max(F.when(batch, F.col("value"))).alias("last_batch"),
            F.count_if(F.col("kind") == "day").alias("days_rewritten"),
        )

    def _day_path(self, version: str, day) -> str:
        value = "__HIVE_DEFAULT_PARTITION__" if day is None else str(day)
        return f"{self.data_path}/version={version}/day={value}"

    def _read_days(self, state: StoreState, days) -> DataFrame | None:
        paths = [self._day_path(state.day_versions[d], d) for d in days if d in state.day_versions]
        if not paths:
            return None
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.data_path)
            .parquet(*paths)
            .select(*self.schema.fieldNames())
        )

    def read(self) -> DataFrame:
        """The current stored rows."""
        state = self.state()
        rows = self._read_days(state, list(state.day_versions))
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        return rows

    def merge(
        self,
        batch_rows: DataFrame,
        batch_ids,
        keys=BUSINESS_KEY,
        id_col: str = ID_COLUMN,
        delivery: tuple[str, int] | None = None,
    ) -> int:
        """Merge ``batch_rows`` (rows of load batches ``batch_ids``) into the store and
        commit; returns the new commit number.  Only the days the rows touch are read and
        rewritten.  ``delivery`` names the stream and micro-batch that brought the rows."""
        state = self.state()
        rows = batch_rows.select(*self.schema.fieldNames()).withColumn("day", day_index())
        touched = [r["day"] for r in rows.select("day").distinct().collect()]
        stored = self._read_days(state, touched)
        merged = merged_rows(stored, rows.drop("day"), keys, id_col).withColumn("day", day_index())

        commit = state.last_commit + 1
        version = f"{commit:08d}-{uuid.uuid4().hex[:12]}"
        # Few files per day, whatever the number of tasks; large days are split.
        merged.hint("rebalance", "day").write.partitionBy("day").parquet(f"{self.data_path}/version={version}")
        record = [(version, "batch", b, commit, None) for b in batch_ids]
        record += [(version, "day", d, commit, None) for d in touched]
        if delivery:
            record.append((version, "delivery", delivery[1], commit, delivery[0]))
        self.spark.createDataFrame(record, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.commits_path)
        return commit


def commit_groups(pending: list, stored: int, batches_per_commit: int | None = None) -> list[list]:
    """``pending`` load batches in order, in one group per commit, for a store of ``stored`` batches.

    Without ``batches_per_commit``, a commit takes a week of hourly batches.  Once five weeks
    are stored it takes three times as many batches as the store holds: each commit may
    rewrite the whole store, so equal steps would rewrite it more often the longer the backlog.
    """
    groups = []
    start = 0
    while start < len(pending):
        held = stored + start
        size = batches_per_commit or (3 * held if held >= 5 * WEEK else WEEK)
        groups.append(pending[start : start + size])
        start += size
    return groups


def merge_batches(
    spark: SparkSession,
    txn: DataFrame,
    store_root: str,
    *,
    batches_per_commit: int | None = None,
    max_commits: int | None = None,
    batch_col: str = BATCH_COLUMN,
) -> DedupStore:
    """Merge every load batch of ``txn`` not yet applied into the store at ``store_root``,
    in ascending batch order, ``batches_per_commit`` consecutive batches per commit (see
    ``commit_groups`` for the number without it).

    Stops after ``max_commits`` commits when given; a later call resumes at the first
    batch not applied.
    """
    store = DedupStore(spark, store_root, T.StructType([txn.schema[c] for c in TXN_SCHEMA.fieldNames()]))
    applied = store.state().applied_batches
    # One id per load batch: bounded by the number of loads, not by rows.
    found = [r[0] for r in txn.select(batch_col).distinct().collect()]
    all_batches = sorted(found, key=lambda b: (b is not None, b))
    pending = [b for b in all_batches if b not in applied]
    for group in commit_groups(pending, len(applied), batches_per_commit)[:max_commits]:
        ids = [b for b in group if b is not None]
        named = F.lit(False)
        if ids:
            # A range, as a long backlog has too many ids to list; what it spans beyond the group is applied.
            others = [b for b in applied if b is not None and ids[0] < b < ids[-1]]
            named = F.col(batch_col).between(ids[0], ids[-1]) & ~F.col(batch_col).isin(others)
        store.merge(txn.where(F.col(batch_col).isNull() | named if None in group else named), group)
    return store
