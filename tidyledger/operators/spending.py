"""What users spend, every purchase counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.operators.enrich import one_row_per_user


def user_spending(txn: DataFrame, users: DataFrame, q1: float | None, q2: float | None) -> DataFrame:
    """Purchases of each known user per currency, beside the user's attributes.

    Rows equal in user, amount, time and currency (in upper case; NULL is one of its own)
    are one purchase.  ``low``, ``medium`` and ``high`` count purchases by amount up to
    ``q1``, up to ``q2`` and above.  Purchases are summed per user before the user join, so a
    busy user brings one row per currency to it.
    """
    valid = txn.where("amount is not null and not isnan(amount) and user_id is not null")
    purchases = valid.select("user_id", "amount", "ts", F.upper("currency").alias("currency")).distinct()
    amount = F.col("amount")
    low, medium = amount <= F.lit(q1), amount <= F.lit(q2)
    spent = purchases.groupBy("user_id", "currency").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.round(F.sum(amount), 2).alias("amount_total"),
        F.count_if(low).alias("low"),
        F.count_if(~low & medium).alias("medium"),
        F.count_if(~low & ~medium).alias("high"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return spent.join(one_row_per_user(users), "user_id")


def spend_report(clean: DataFrame) -> DataFrame:
    """Clean transactions per currency, by category, age group and credit score band, with every subtotal.

    ``level`` names the columns that a row is broken down by, such as ``category+age_from``, or
    ``all``; the others are NULL in it.  Rows are summed per user first, so the subtotals,
    which need each user once, are made from far fewer rows.
    """
    groups = ("category", "age_from", "credit_from")
    per_user = clean.groupBy(
        F.upper("currency").alias("currency"),
        "category",
        (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_from"),
        (F.floor(F.col("credit_score") / 100) * 100).cast("int").alias("credit_from"),
        "user_id",
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    subsets = [[g for i, g in enumerate(groups) if mask >> i & 1] for mask in range(1 << len(groups))]
    named = F.concat_ws("+", *[F.when(F.grouping(g) == 0, F.lit(g)) for g in groups])
    report = per_user.groupingSets([["currency", *s] for s in subsets], "currency", *groups).agg(
        F.when(named == "", "all").otherwise(named).alias("level"),
        F.sum("n").alias("transactions"),
        F.count_distinct("user_id").alias("users"),
        F.round(F.sum("amount"), 2).alias("amount_total"),
    )
    return report.select("currency", "level", *groups, "transactions", "users", "amount_total")
