"""Stored summaries of the amounts of each load batch, and quartiles merged from them.

A summary is a quantile sketch of a few kilobytes, whatever the size of the batch.  The
quartiles of all amounts up to any batch come from the summaries alone, so transactions
are read once, when their batch is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyledger.operators.statistics import not_nan

SUMMARY_SCHEMA = "batch_id bigint, n_amounts bigint, amounts binary"
# Values that a sketch keeps on its top level.  The rank of a quantile is then off by less
# than 0.2 % of the number of amounts in 99 of 100 cases, and exact for fewer amounts than this.
SKETCH_SIZE = 2000


def add_batches(txn: DataFrame, path: str) -> None:
    """Append a summary of each batch of ``txn`` that is newer than those stored at ``path``.

    Batches are numbered in the order of their arrival.  The filter on the number reaches the
    scan of ``txn``, so older transactions are not read again.
    """
    spark = txn.sparkSession
    newest = stored_summaries(spark, path).agg(F.max("batch_id")).first()[0]
    new = txn if newest is None else txn.where(F.col("batch_id") > newest)
    amount = F.when(not_nan(F.col("amount")), F.col("amount"))
    summaries = new.groupBy("batch_id").agg(F.count(amount).alias("n_amounts"), F.kll_sketch_agg_double(amount, SKETCH_SIZE).alias("amounts"))
    summaries.write.mode("append").parquet(path)


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The summaries at ``path``; none where no batch was added yet."""
    # Appending no rows creates the folder where it is missing.
    spark.createDataFrame([], SUMMARY_SCHEMA).write.mode("append").parquet(path)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def quartile_history(summaries: DataFrame) -> DataFrame:
    """Quartiles of the amounts of each batch and all before it, NULL as long as there are none.

    The running merge is one sequence, with one small row per batch.
    """
    so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = summaries.select(
        "batch_id",
        F.sum("n_amounts").over(so_far).alias("n_amounts"),
        F.kll_merge_agg_double("amounts", SKETCH_SIZE).over(so_far).alias("amounts"),
    )
    quartiles = [
        F.when(F.col("n_amounts") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(p))).alias(name)
        for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75))
    ]
    return merged.select("batch_id", "n_amounts", *quartiles)
