"""How activity and turnover develop from day to day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.functions.time import utc_date
from tidyledger.operators.statistics import not_nan

WEEK, MONTH = 7, 30


def active_days(txn: DataFrame) -> DataFrame:
    """The UTC days on which each user has a transaction: a row per user and period of 64 days.

    ``days`` holds one bit per day, so a task groups and sorts a row per period instead of
    one per day.
    """
    rows = txn.where("ts is not null").select("user_id", F.unix_date(utc_date("ts")).alias("day"))
    rows = rows.select("user_id", F.shiftright("day", 6).alias("period"), F.expr("shiftleft(1L, day & 63)").alias("day"))
    return rows.groupBy("user_id", "period").agg(F.bit_or("day").alias("days"))


def days_apart(active: DataFrame) -> DataFrame:
    """Each ``day`` of the users' ``active_days``, with the days ``since`` the user's last one and ``until`` the next."""
    is_set = "filter(sequence(0, 63), i -> shiftright(days, i) & 1 = 1)"
    periods = active.select("user_id", "period", F.expr(f"transform({is_set}, i -> period * 64 + i)").alias("days"))
    own = Window.partitionBy("user_id").orderBy("period")
    before, after = F.lag(F.element_at("days", -1)).over(own), F.lead(F.element_at("days", 1)).over(own)
    periods = periods.select("days", F.concat(F.array(before), "days", F.array(after)).alias("around"))
    gaps = "transform(days, (d, i) -> struct(date_from_unix_date(d) AS day, d - around[i] AS since, around[i + 2] - d AS until))"
    return periods.select(F.inline(F.expr(gaps)))


def active_users(txn: DataFrame, users: DataFrame) -> DataFrame:
    """Known users with a transaction on each day, in the 7 and the 30 days that end with it, and new ones.

    One row per UTC day with such a user; rows without a time take no part.

    A user is active in the trailing week from each transaction until a week after it.  Only
    the days on which that state begins and ends are counted, so each user's days are read
    once and not copied for every day they count towards.  The running sum that follows
    has one row per day.
    """
    # An inner join with distinct users: a semi join would be moved before the grouping and sort every transaction.
    days = days_apart(active_days(txn).join(users.select("user_id").distinct(), "user_id"))

    def change(after: int, **counts: Column) -> Column:
        names = ("users_1d", "users_7d", "users_30d", "new_users")
        return F.struct(F.date_add("day", after).alias("day"), *[counts.get(n, F.lit(0)).cast("long").alias(n) for n in names])

    def apart(gap: str, length: int) -> Column:
        return F.coalesce(F.col(gap) > length, F.lit(True)).cast("int")

    changes = F.array(
        change(0, users_1d=F.lit(1), users_7d=apart("since", WEEK), users_30d=apart("since", MONTH), new_users=F.isnull("since")),
        change(WEEK, users_7d=-apart("until", WEEK)),
        change(MONTH, users_30d=-apart("until", MONTH)),
    )
    names = ("users_1d", "users_7d", "users_30d", "new_users")
    by_day = days.select(F.inline(changes)).groupBy("day").agg(*[F.sum(n).alias(n) for n in names])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = [F.sum(n).over(so_far).alias(n) for n in ("users_7d", "users_30d")]
    return by_day.select("day", "users_1d", *running, "new_users").where("users_1d > 0")


def daily_restatements(txn: DataFrame) -> DataFrame:
    """Purchases and turnover of each day and currency as they were known 0, 1, 2, ... days after it.

    Rows equal in user, amount, time and currency (in upper case) are one purchase, known
    from the day its first row arrived.  There is a row for each number of days after which
    purchases were ``added``; ``purchases`` and ``amount_total`` include all known by then.
    """
    rows = txn.where(F.col("ts").isNotNull() & not_nan(F.col("amount")))
    key = ("user_id", "amount", "ts", "currency")
    purchases = rows.withColumn("currency", F.upper("currency")).groupBy(*key).agg(F.min("ingested_at").alias("arrived"))
    day = utc_date("ts")
    after = F.greatest(F.date_diff(utc_date("arrived"), day), F.lit(0))
    added = purchases.groupBy(day.alias("day"), "currency", after.alias("days_after")).agg(
        F.count(F.lit(1)).alias("added"), F.sum("amount").alias("amount")
    )
    by_then = Window.partitionBy("day", "currency").orderBy("days_after").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return added.select(
        "day",
        "currency",
        "days_after",
        "added",
        F.sum("added").over(by_then).alias("purchases"),
        F.round(F.sum("amount").over(by_then), 2).alias("amount_total"),
    )
