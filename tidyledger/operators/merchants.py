"""Merchants: amounts unusual for a merchant, and names that are probably one merchant.

Merchant names are typed by hand, so they differ in case, spaces and letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def same_merchant(name: str) -> Column:
    """The name by which rows belong to one merchant: lower case, without surrounding spaces."""
    return F.lower(F.trim(name))


def group_quartiles(df: DataFrame, group: str, value: str, partitions: int | None = None) -> DataFrame:
    """Exact discrete quartiles of very many groups at once: ``(group, q1, q3)``.

    ``q1`` and ``q3`` are the values at rank ceil(n/4) and ceil(3n/4) of the group's n rows.
    Ranks are running counts of distinct values.  They are range-partitioned by group and
    value, so a group with a large part of all rows is spread over many tasks, and only one
    number for each task that has a part of it is put in order in one place.

    Needs a checkpoint folder (``spark.checkpoint.dir``).
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(group, value).agg(F.count("*").alias("__n"))
    runs = counts.repartitionByRange(n, group, value).withColumn("__part", F.spark_partition_id()).checkpoint()
    totals = runs.groupBy("__part", group).agg(F.sum("__n").alias("__total"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "__part", group, F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__before"), F.sum("__total").over(whole).alias("__rows")
    )
    in_run = Window.partitionBy("__part", group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = runs.withColumn("__own", F.sum("__n").over(in_run)).join(totals, ["__part", group])
    rank = F.col("__before") + F.col("__own")
    return ranked.groupBy(group).agg(
        F.min(F.when(4 * rank >= F.col("__rows"), F.col(value))).alias("q1"),
        F.min(F.when(4 * rank >= 3 * F.col("__rows"), F.col(value))).alias("q3"),
    )


def merchant_outliers(txn: DataFrame) -> DataFrame:
    """Rows whose amount lies outside the 1.5-interquartile fences of their merchant, with the fences.

    Rows without a merchant or a valid amount take no part.
    """
    rows = txn.where("merchant is not null and amount is not null and not isnan(amount)")
    rows = rows.withColumn("__name", same_merchant("merchant"))
    quartiles = group_quartiles(rows.select("__name", "amount"), "__name", "amount")
    gap = 1.5 * (F.col("q3") - F.col("q1"))
    fences = quartiles.select("__name", (F.col("q1") - gap).alias("lower"), (F.col("q3") + gap).alias("upper"))
    return rows.join(fences, "__name").where("amount < lower or amount > upper").drop("__name")


def similar_names(names: DataFrame, percent: int = 75) -> DataFrame:
    """Pairs of different ``name``s that share enough runs of three characters: ``(name_a, name_b, similarity)``.

    ``names`` has distinct names.  They are compared by their runs in lower case and without
    surrounding spaces.  A pair is found by a run among the rarest of both names: names that
    are ``percent`` / 100 alike share at least one of these, so common runs bring no pairs
    together, and no pair is missed.
    """
    text = names.select(same_merchant("name").alias("text")).distinct().where("text <> ''")
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.char_length("text") - 2, F.lit(1))), lambda i: F.substring("text", i, 3))
    text = text.select("text", F.array_distinct(runs).alias("runs"))
    each = text.select("text", F.explode("runs").alias("run"))
    rarity = each.groupBy("run").agg(F.count("*").alias("n"))
    ordered = each.join(rarity, "run").groupBy("text").agg(F.sort_array(F.collect_list(F.struct("n", "run"))).alias("runs"))
    size = F.size("runs")
    needed = F.floor((percent * size + 99) / 100)
    ordered = ordered.select("text", F.col("runs.run").alias("runs"), F.slice("runs.run", 1, (size - needed + 1).cast("int")).alias("rare"))
    keyed = ordered.select("text", "runs", F.explode("rare").alias("run"))
    a, b = (keyed.select("run", F.struct("text", "runs").alias(side)) for side in "ab")
    sizes = F.size("a.runs"), F.size("b.runs")
    fits = 100 * F.least(*sizes) >= percent * F.greatest(*sizes)
    pairs = a.join(b, "run").where((F.col("a.text") < F.col("b.text")) & fits).select("a", "b").distinct()
    both = F.size(F.array_intersect("a.runs", "b.runs"))
    pairs = pairs.select(F.col("a.text").alias("ta"), F.col("b.text").alias("tb"), both.alias("both"), (sizes[0] + sizes[1] - both).alias("either"))
    pairs = pairs.where(100 * F.col("both") >= percent * F.col("either"))
    pairs = pairs.select("ta", "tb", (F.col("both") / F.col("either")).alias("similarity"))
    pairs = pairs.union(text.select("text", "text", F.lit(1.0)))

    spelled = names.select("name", same_merchant("name").alias("text"))
    first, second = (spelled.select(F.col("name").alias(n), F.col("text").alias(t)) for n, t in (("x", "ta"), ("y", "tb")))
    found = pairs.join(first, "ta").join(second, "tb").where("ta <> tb or x < y")
    return found.select(F.least("x", "y").alias("name_a"), F.greatest("x", "y").alias("name_b"), "similarity")
