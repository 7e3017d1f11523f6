"""Tables that a job writes on its way, and graph components built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.session import new_work_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the session's shared work folder and read back.

    What follows starts from files that every executor reaches, so a lost executor
    costs no earlier step, and a table used several times is computed once.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Connected components of undirected ``edges`` (``a``, ``b``): ``(node, component)``.

    ``component`` is the smallest node reachable.  In each round every node takes the
    smallest label among its own and its neighbours', and then the label of its label,
    so a path of n nodes needs about log n rounds.  Before the first round, every node and
    its neighbours are linked to the smallest of them instead of to each other, which
    leaves few links of a dense cluster.  Labels are minima, which Spark combines before it
    shuffles; only whether any label changed reaches the driver.  No edges give no rows.
    """
    edges = written(edges.where("a is not null and b is not null").distinct(), name)
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    hubs = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    edges = hubs.union(least).distinct()
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = written(both.distinct(), name)
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    labels = written(labels, name)
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        step = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("label")
        )
        above = labels.select(F.col("node").alias("label"), F.col("component").alias("top"))
        step = step.join(above, "label", "left").select(
            "node", "old", F.least("label", F.coalesce("top", "label")).alias("component")
        )
        step = written(step, name)
        labels = step.select("node", "component")
        if step.where("component <> old").isEmpty():
            return labels


def sent_if_small(df: DataFrame, limit: int = 32 << 20) -> DataFrame:
    """``df``, a table from ``written``, marked to go to every task if its rows take at most ``limit`` bytes as text."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))).cast("long")).alias("bytes")).first().bytes
    return F.broadcast(df) if (size or 0) <= limit else df


def joined_to_few(left: DataFrame, right: DataFrame, on: list[str], copies: str, total: int) -> DataFrame:
    """Left join with a table of one row per key, where one key may have a large part of ``left``.

    Column ``copies`` of ``right`` tells how many rows of ``left`` have the key, of ``total``.
    Keys with more than a ten-thousandth of them go to every task, at most 10,000 rows, so
    that no task gets all rows of such a key.
    """
    many = F.col(copies) > max(1000, total // 10_000)
    new = [c for c in right.columns if c not in (*on, copies)]
    busy = F.broadcast(right.where(many).drop(copies).withColumn("__busy", F.lit(True)))
    met = left.join(busy, on, "left")
    rest = met.where("__busy is null").drop("__busy", *new).join(right.where(~many).drop(copies), on, "left")
    return rest.unionByName(met.where("__busy").drop("__busy"))
