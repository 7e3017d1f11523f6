"""Where duplicates come from: late repeats per channel, and retries of a payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.functions.markers import is_marked
from tidyledger.operators.dedup import BUSINESS_KEY

HOUR_MICROS = 3_600_000_000


def duplicate_causes(txn: DataFrame) -> DataFrame:
    """Repeats of business keys per channel and full hours after the key's first arrival.

    The first arrival is the row with the smallest ``ingested_at``, then id, then channel
    (NULL last); every other row of the key is a repeat.  Returns ``channel``,
    ``delay_hours``, ``repeats`` and ``marked`` (repeats whose id has the marker).

    Rows are counted per key, arrival and channel before they meet the key's first
    arrival, and adaptive skew-join splitting spreads a key with very many arrivals.
    """
    marked = F.coalesce(is_marked(F.col("transaction_id")), F.lit(False))
    rows = txn.select(*BUSINESS_KEY, "ingested_at", "channel", "transaction_id", marked.alias("marked"))
    arrival = F.struct("ingested_at", "transaction_id", F.col("channel").isNull(), "channel", "marked")
    firsts = rows.groupBy(*[F.col(k).alias(f"first_{k}") for k in BUSINESS_KEY]).agg(F.min(arrival).alias("first"))
    counted = rows.groupBy(*BUSINESS_KEY, "ingested_at", "channel", "marked").agg(F.count(F.lit(1)).alias("n"))
    both = counted.join(firsts, [F.col(k).eqNullSafe(F.col(f"first_{k}")) for k in BUSINESS_KEY])
    is_first = (
        F.col("ingested_at").eqNullSafe(F.col("first.ingested_at"))
        & F.col("channel").eqNullSafe(F.col("first.channel"))
        & (F.col("marked") == F.col("first.marked"))
    )
    delay = F.unix_micros("ingested_at") - F.unix_micros("first.ingested_at")
    repeats = both.select(
        "channel",
        F.floor(delay / HOUR_MICROS).alias("delay_hours"),
        "marked",
        (F.col("n") - is_first.cast("long")).alias("n"),
    )
    return (
        repeats.where("n > 0")
        .groupBy("channel", "delay_hours")
        .agg(F.sum("n").alias("repeats"), F.sum(F.when(F.col("marked"), F.col("n")).otherwise(0)).alias("marked"))
    )


def repeated_payments(txn: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Payments of the same user and amount at most ``within_seconds`` after the one before.

    Rows equal on the business key are one payment, named by its greatest id.  Rows
    without a user, a time or a valid amount are left out.  Each payment of a chain but
    the first gives a row with the payment before it and the gap in seconds.

    Time is cut into slots as long as the gap allowed, so the payment before lies in the
    same slot or the one before that.  Each payment goes to its own slot and, as a
    candidate only, to the next: a user with very many equal amounts is spread over
    slots instead of being one task.
    """
    valid = txn.where("user_id is not null and ts is not null and amount is not null and not isnan(amount)")
    payments = valid.groupBy(*BUSINESS_KEY).agg(F.max("transaction_id").alias("transaction_id"))
    slot = F.floor(F.unix_seconds("ts") / within_seconds)
    placed = payments.select("*", slot.alias("own"), F.explode(F.array(slot, slot + 1)).alias("slot"))
    before = F.lag(F.struct("ts", "transaction_id")).over(Window.partitionBy("user_id", "amount", "slot").orderBy("ts"))
    gap = F.unix_micros("ts") - F.unix_micros("before.ts")
    return (
        placed.withColumn("before", before)
        .where((F.col("own") == F.col("slot")) & (gap <= within_seconds * 1_000_000))
        .select(
            *BUSINESS_KEY,
            "transaction_id",
            F.col("before.ts").alias("previous_ts"),
            F.col("before.transaction_id").alias("previous_id"),
            (gap / 1_000_000).alias("gap_seconds"),
        )
    )
