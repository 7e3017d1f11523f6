"""Layout and plan properties that row comparisons cannot see: amount-range partitions,
the replicated user table, held rows and their release, filters reaching the scan,
and the final sort."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from tests.conftest import table_root
from tidyledger.operators.dedup import deduplicate, duplicate_rank
from tidyledger.operators.enrich import enrich_with_users
from tidyledger.operators.layout import chronological_sort, range_partition
from tidyledger.plans.preprocess import preprocess_variant
from tidyledger.schemas import TXN_SCHEMA
from tidyledger.sources.tables import read_txn, read_users


def plan_text(df, mode: str = "formatted") -> str:
    """The text ``explain`` prints for ``df``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_range_partition_orders_amount_ranges(spark):
    txn = read_txn(spark, table_root("sf0.01"))
    laid = range_partition(txn, 3)
    assert laid.rdd.getNumPartitions() == 3
    bounds = (
        laid.withColumn("p", F.spark_partition_id())
        .where(F.col("amount").isNotNull() & ~F.isnan("amount"))
        .groupBy("p")
        .agg(F.min("amount").alias("lo"), F.max("amount").alias("hi"))
        .orderBy("p")
        .collect()
    )
    assert len(bounds) == 3
    for left, right in zip(bounds, bounds[1:]):
        assert left["hi"] <= right["lo"]
    assert laid.count() == txn.count()


def test_large_amount_ranges_are_read_by_several_tasks(spark):
    txn = read_txn(spark, table_root("sf0.01"))
    rows = txn.count()
    laid = range_partition(txn, 3, rows=rows, rows_per_task=rows // 10)
    assert laid.rdd.getNumPartitions() == 12
    task = F.spark_partition_id()
    tasks = laid.groupBy(task.alias("p")).count().collect()
    assert max(r["count"] for r in tasks) < rows / 6
    ranges = laid.where("amount is not null").groupBy(F.floor(task / 4).alias("range")).agg(F.min("amount"), F.max("amount"))
    bounds = [tuple(r) for r in ranges.orderBy("range").collect()]
    assert len(bounds) == 3 and all(left[2] <= right[1] for left, right in zip(bounds, bounds[1:]))


def test_broadcast_join_replicates_users_and_keeps_transactions_in_place(spark):
    root = table_root("sf0.01")
    joined = enrich_with_users(read_txn(spark, root), read_users(spark, root), strategy="broadcast")
    joined.write.format("noop").mode("overwrite").save()
    plan = plan_text(joined)
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning(user_id" not in plan


def test_broadcast_falls_back_to_shuffle_above_the_size_limit(spark):
    root = table_root("sf0.01")
    joined = enrich_with_users(read_txn(spark, root), read_users(spark, root), strategy="broadcast", broadcast_limit_bytes=1)
    assert "Broadcast" not in plan_text(joined)
    assert joined.count() == enrich_with_users(read_txn(spark, root), read_users(spark, root)).count()


def test_held_rows_are_released(spark):
    root = table_root("sf0.01")
    with preprocess_variant(read_txn(spark, root), read_users(spark, root), "cached") as pre:
        assert pre.filtered.storageLevel.useMemory
        pre.frame.write.format("noop").mode("overwrite").save()
    assert not pre.filtered.storageLevel.useMemory and not pre.filtered.storageLevel.useDisk


def test_partitioned_variant_lays_out_three_ranges_before_the_filter(spark):
    root = table_root("sf0.01")
    pre = preprocess_variant(read_txn(spark, root), read_users(spark, root), "partitioned")
    plan = plan_text(pre.filtered, "extended")
    assert "RepartitionByExpression" in plan and "rangepartitioning(amount" in plan and ", 3)" in plan


def test_filters_reach_the_scan(spark):
    root = table_root("sf0.01")
    pre = preprocess_variant(read_txn(spark, root), read_users(spark, root), "basic", outliers="drop")
    scan = plan_text(pre.filtered)
    assert "PushedFilters: [IsNotNull(amount), GreaterThanOrEqual(amount" in scan
    amounts_only = pre.filtered.select("amount")
    assert "ReadSchema: struct<amount:double>" in plan_text(amounts_only)


def test_chronological_sort_puts_null_times_first_then_ids(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [("B", t), ("A", t), (None, t), ("C", None), ("A", t - dt.timedelta(hours=1))]
    df = spark.createDataFrame(
        [(i, "U1", 1.0, ts, None, None, None, None, t, 1) for i, ts in rows], TXN_SCHEMA
    ).repartition(3)
    got = [(r["transaction_id"], r["ts"]) for r in chronological_sort(df).collect()]
    assert got == [("C", None), ("A", t - dt.timedelta(hours=1)), (None, t), ("A", t), ("B", t)]


def test_cleaning_deduplicates_on_the_whole_key_before_the_user_join(spark):
    from tidyledger.plans.cleaning import clean_frame

    root = table_root("sf0.01")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pre = preprocess_variant(read_txn(spark, root), read_users(spark, root), "basic")
        plan = plan_text(clean_frame(pre))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    # The survivors are grouped on the whole business key, and the user join has a
    # shuffle of its own on the user id.
    assert "hashpartitioning(user_id#" in plan
    keyed = [line for line in plan.splitlines() if "hashpartitioning(" in line and "ts#" in line]
    assert keyed, plan


@pytest.mark.parametrize("operator", [deduplicate, duplicate_rank])
def test_finding_duplicates_moves_each_row_once(spark, operator):
    txn = read_txn(spark, table_root("sf0.01"))
    plan = plan_text(operator(txn), mode="simple")
    assert plan.count("Exchange") == plan.count("FileScan") == 1 and "Join" not in plan
    # A key with a large share of the rows is still split over tasks.
    hot = txn.withColumn("user_id", F.lit("U1")).withColumn("amount", F.lit(1.0)).withColumn("ts", F.lit(None).cast("timestamp"))
    assert "Join" in plan_text(operator(hot), mode="simple")
