"""The incrementally merged store equals deduplicating everything loaded, whatever the
batch grouping, and resumes after a stop without applying a batch twice."""

from __future__ import annotations

import datetime as dt

from tidyledger.operators.dedup import deduplicate
from tidyledger.schemas import TXN_SCHEMA
from tidyledger.sources.dedup_store import DedupStore, commit_groups, merge_batches, merged_rows

T0 = dt.datetime(2026, 3, 1, 10)


def row(tid, user, amount, hours, batch, memo=None):
    ts = None if hours is None else T0 + dt.timedelta(hours=hours)
    return (tid, user, amount, ts, "shop", "card", "EUR", memo, T0, batch)


ROWS = [
    row("T1", "U1", 1.0, 0, 1),
    row("DUP_T1", "U1", 1.0, 0, 2),  # a marked copy arriving later; T1 stays
    row("123", "U2", 2.0, 1, 1),
    row("DUP_123", "U2", 2.0, 1, 3),  # sorts above its original and replaces it
    row("T9", "U3", 3.0, 30, 2),
    row("T10", "U3", 3.0, 30, 1),  # smaller id arriving first, replaced later
    row("T5", "U5", float("nan"), 2, 1),
    row("T6", "U5", float("nan"), 2, 4),
    row("N1", None, None, None, 2),
    row("N2", None, None, None, 4),
    row("S", "U7", 7.0, 50, 3, "first memo"),
    row("S", "U7", 7.0, 50, 4, "second memo"),  # tied on the greatest id: both stay
    row("L", "U8", 8.0, -70, 4),  # a late row for an old day
]


def as_set(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_merge_equals_deduplicate_in_any_grouping(spark, scratch):
    txn = spark.createDataFrame(ROWS, TXN_SCHEMA)
    expected = as_set(deduplicate(txn))
    for per_commit in (1, 2, 4):
        store = merge_batches(spark, txn, f"{scratch}/store{per_commit}", batches_per_commit=per_commit)
        assert as_set(store.read()) == expected


def test_merge_resumes_and_never_applies_twice(spark, scratch):
    txn = spark.createDataFrame(ROWS, TXN_SCHEMA)
    root = f"{scratch}/store"
    merge_batches(spark, txn, root, batches_per_commit=1, max_commits=2)
    state = DedupStore(spark, root).state()
    assert state.applied_batches == {1, 2} and state.last_commit == 1
    store = merge_batches(spark, txn, root, batches_per_commit=1)
    assert DedupStore(spark, root).state().applied_batches == {1, 2, 3, 4}
    assert as_set(store.read()) == as_set(deduplicate(txn))
    # Running again finds nothing to apply and leaves the store unchanged.
    merge_batches(spark, txn, root, batches_per_commit=1)
    assert DedupStore(spark, root).state().last_commit == 3
    assert as_set(DedupStore(spark, root).read()) == as_set(deduplicate(txn))


def test_uncommitted_version_is_ignored(spark, scratch):
    txn = spark.createDataFrame(ROWS, TXN_SCHEMA)
    root = f"{scratch}/store"
    merge_batches(spark, txn, root, batches_per_commit=2, max_commits=1)
    before = as_set(DedupStore(spark, root).read())
    # Rows written under a version no commit names, as a merge stopped midway leaves them.
    spark.createDataFrame(ROWS[:3], TXN_SCHEMA).write.parquet(f"{root}/data/version=orphan/day=20512")
    assert as_set(DedupStore(spark, root).read()) == before
    store = merge_batches(spark, txn, root, batches_per_commit=2)
    assert as_set(store.read()) == as_set(deduplicate(txn))


def test_streaming_merge_counts_every_row_once(spark, scratch):
    import os
    import time

    from tidyledger.streaming.merge import start_batch_merge

    source, root, ckpt = f"{scratch}/src", f"{scratch}/store", f"{scratch}/ckpt"
    os.makedirs(source)
    txn = spark.createDataFrame(ROWS, TXN_SCHEMA)

    def drop(batch_ids, seq):
        txn.where(txn.batch_id.isin(batch_ids)).coalesce(1).write.mode("append").parquet(source)
        newest = max((os.path.join(source, f) for f in os.listdir(source) if f.endswith(".parquet")), key=os.path.getctime)
        stamp = time.time() - 10_000 + seq * 10
        os.utime(newest, (stamp, stamp))

    def run():
        start_batch_merge(spark, source, root, ckpt, max_files_per_trigger=1).awaitTermination()

    drop([1, 2], 1)
    run()
    drop([3], 2)
    drop([2], 3)  # batch 2 delivered again: its rows count again
    run()
    drop([4], 4)
    run()
    state = DedupStore(spark, root).state()
    assert state.applied_batches == {1, 2, 3, 4}
    everything = txn.union(txn.where("batch_id = 2"))
    assert as_set(DedupStore(spark, root).read()) == as_set(deduplicate(everything))


def test_split_batches_replays_and_rows_without_a_batch(spark, scratch):
    from tidyledger.streaming.merge import merge_delivery

    rows = [*ROWS, row("X", "U9", 9.0, 5, None), row("Y", "U9", 9.5, 5, None)]
    txn = spark.createDataFrame(rows, TXN_SCHEMA)
    store = DedupStore(spark, f"{scratch}/store")
    for number, part in enumerate((rows[::2], rows[1::2])):
        part = spark.createDataFrame(part, TXN_SCHEMA)
        assert merge_delivery(store, part, "stream", number)
        assert not merge_delivery(store, part, "stream", number)
    assert as_set(store.read()) == as_set(deduplicate(txn))
    for _ in range(2):
        batches = merge_batches(spark, txn, f"{scratch}/batches", batches_per_commit=2)
        assert as_set(batches.read()) == as_set(deduplicate(txn))


def test_history_lists_each_commit(spark, scratch):
    txn = spark.createDataFrame(ROWS, TXN_SCHEMA)
    store = merge_batches(spark, txn, f"{scratch}/store", batches_per_commit=3)
    rows = sorted(store.history().collect(), key=lambda r: r["commit"])
    assert [(r["commit"], r["n_batches"], r["first_batch"], r["last_batch"]) for r in rows] == [(0, 3, 1, 3), (1, 1, 4, 4)]
    assert all(r["days_rewritten"] >= 1 for r in rows)


def test_merging_does_not_sort_whole_rows(spark):
    txn = spark.createDataFrame(ROWS, TXN_SCHEMA)
    merged = merged_rows(txn.limit(5), txn)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert as_set(merged) == as_set(deduplicate(txn.limit(5).union(txn)))


def test_a_long_backlog_rewrites_the_store_a_few_times():
    for n in (100, 785, 10_000, 500_000):
        pending = list(range(n))
        groups = commit_groups(pending, 0)
        assert [b for group in groups for b in group] == pending
        # Each commit may rewrite everything stored by then.
        assert sum(group[-1] + 1 for group in groups) <= 4 * n
    assert [len(group) for group in commit_groups(list(range(785)), 0)] == [168, 168, 168, 168, 113]
    assert [len(group) for group in commit_groups(list(range(2000)), 0, 900)] == [900, 900, 200]


def test_batches_that_arrive_between_applied_ones_are_merged_once(spark, scratch):
    txn = spark.createDataFrame(ROWS, TXN_SCHEMA)
    merge_batches(spark, txn.where("batch_id in (2, 3)"), f"{scratch}/store")
    store = merge_batches(spark, txn, f"{scratch}/store")
    assert as_set(store.read()) == as_set(deduplicate(txn))


def test_the_state_of_a_store_is_read_once(spark, scratch):
    rows = [*ROWS, row("X", "U9", 9.0, 5, None)]
    txn = spark.createDataFrame(rows, TXN_SCHEMA)
    store = merge_batches(spark, txn, f"{scratch}/store", batches_per_commit=3)
    for number in (0, 1):
        store.merge(txn.where("batch_id = 4"), [4], delivery=("stream", number))
    context = spark.sparkContext
    context.setJobGroup(scratch, "state")
    try:
        state = store.state()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert state.last_commit == 3
    assert state.applied_batches == {None, 1, 2, 3, 4}
    assert state.deliveries == {"stream": 1}
    # Four days, and the rows without a time.
    assert {day is None for day in state.day_versions} == {True, False} and len(state.day_versions) == 5
    # One grouping of the commit records: its shuffle and its result.
    assert len(context.statusTracker().getJobIdsForGroup(scratch)) <= 2
