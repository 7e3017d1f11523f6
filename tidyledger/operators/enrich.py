"""Attaching user attributes to transactions, and inspecting what that join loses.

The join is an exact inner equi-join on the user id: case, spaces and Unicode
count, NULL matches nothing, and a user listed twice yields two output rows.

Strategy
--------
``"auto"`` leaves the choice to Spark: the planner broadcasts the user side when its
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and adaptive
execution re-checks that against measured shuffle sizes; otherwise both sides are
hash-partitioned on the user id and skewed partitions (a user owning a large share
of transactions) are split by the adaptive skew-join rule.

``"broadcast"`` replicates the user table to every task so transactions are never
shuffled for the join.  The replicated size is checked first: the user rows are
counted and their key bytes summed in one narrow aggregate, and a table above
``broadcast_limit_bytes`` is joined by shuffle instead.

``"shuffle"`` forces a partitioned join.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

USER_KEY = "user_id"
USER_ATTRIBUTES = ("credit_score", "age")
DEFAULT_BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024
# Fixed per-row cost of a replicated user row beyond its key text: two ints, null bits,
# the row itself and its share of a hash table that doubles when it is full.
_ROW_OVERHEAD_BYTES = 128


def estimated_broadcast_bytes(users: DataFrame, key: str = USER_KEY) -> int:
    """Upper estimate of the in-memory size of ``users`` when replicated."""
    row = users.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.octet_length(F.col(key))), F.lit(0)).alias("key_bytes"),
    ).first()
    return int(row["n"]) * _ROW_OVERHEAD_BYTES + int(row["key_bytes"])


def fits_broadcast(users: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES, key: str = USER_KEY) -> bool:
    return estimated_broadcast_bytes(users, key) <= limit_bytes


def enrich_with_users(
    txn: DataFrame,
    users: DataFrame,
    *,
    strategy: str = "auto",
    key: str = USER_KEY,
    attributes=USER_ATTRIBUTES,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Inner join of ``txn`` to ``users`` on ``key``: the key first, then the
    remaining transaction columns, then ``attributes``."""
    right = users.select(key, *attributes)
    if strategy == "broadcast":
        if fits_broadcast(right, broadcast_limit_bytes, key):
            right = F.broadcast(right)
        else:
            log.warning("user table exceeds %d bytes; joining by shuffle instead of broadcast", broadcast_limit_bytes)
            right = right.hint("shuffle_merge")
    elif strategy == "shuffle":
        right = right.hint("shuffle_merge")
    elif strategy != "auto":
        raise ValueError(f"unknown join strategy {strategy!r}")
    return txn.join(right, on=key, how="inner")


def unmatched_transactions(
    txn: DataFrame,
    users: DataFrame,
    *,
    key: str = USER_KEY,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Transactions the inner join drops, with ``reason`` 'null_user' or 'unknown_user'.

    NULL keys never need the join, so they are split off before it; this also
    keeps a mass of NULL keys from landing in one shuffle partition.
    """
    k = F.col(key)
    null_rows = txn.where(k.isNull()).withColumn("reason", F.lit("null_user"))
    keys = users.select(key).where(F.col(key).isNotNull())
    if fits_broadcast(keys, broadcast_limit_bytes, key):
        keys = F.broadcast(keys)
    unknown = (
        txn.where(k.isNotNull())
        .join(keys, on=key, how="left_anti")
        .select(*txn.columns)
        .withColumn("reason", F.lit("unknown_user"))
    )
    return null_rows.unionByName(unknown)


def repeated_users(users: DataFrame, *, key: str = USER_KEY, attributes=USER_ATTRIBUTES) -> DataFrame:
    """User ids present in more than one row, with their row count and the number
    of distinct attribute combinations (NULL counted as a value)."""
    versions = users.groupBy(key, *attributes).agg(F.count(F.lit(1)).alias("_rows"))
    return (
        versions.groupBy(key)
        .agg(F.sum("_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") > 1)
        .select(key, F.col("n_rows").cast("bigint"), F.col("n_versions").cast("bigint"))
    )


def user_multiplicity(users: DataFrame, *, key: str = USER_KEY) -> DataFrame:
    """Rows per user id (``m``): how many output rows the join makes of one transaction."""
    return users.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("m"))


def one_row_per_user(users: DataFrame, *, key: str = USER_KEY, attributes=USER_ATTRIBUTES) -> DataFrame:
    """One row per user id, the greatest attribute combination where a user is listed
    with several; joining to it gives each transaction exactly one user row."""
    best = F.max(F.struct(*[F.col(a) for a in attributes])).alias("_a")
    return users.groupBy(key).agg(best).select(key, *[F.col(f"_a.{a}").alias(a) for a in attributes])


def join_fanout(txn: DataFrame, users: DataFrame, *, key: str = USER_KEY) -> DataFrame:
    """Per user id of the transactions (NULL ids form one row): ``n_txn``, its ``share`` of
    all transactions, ``user_rows`` (matching user rows, 0 when unknown) and
    ``joined_rows``, the rows the user join makes of them.

    Shows which users dominate the join and where repeated users multiply rows, to
    size the join and decide where skew handling is needed.  Both sides are counted
    map-side before anything is shuffled.
    """
    total = F.lit(txn.count())  # one number, answered from the Parquet footers for a plain scan
    per_user = txn.groupBy(key).agg(F.count(F.lit(1)).alias("n_txn"))
    counted = per_user.join(user_multiplicity(users, key=key), key, "left")
    return counted.select(
        key,
        F.col("n_txn").cast("bigint").alias("n_txn"),
        (F.col("n_txn") / total).alias("share"),
        F.coalesce(F.col("m"), F.lit(0)).cast("bigint").alias("user_rows"),
        (F.col("n_txn") * F.coalesce(F.col("m"), F.lit(0))).cast("bigint").alias("joined_rows"),
    )
