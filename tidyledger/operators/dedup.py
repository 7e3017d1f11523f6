"""Deduplication of transactions on a business key.

Rows are duplicates when they agree on the business key ``(user_id, amount, ts)``;
NULL equals NULL and NaN equals NaN, text compares exactly.  As the job codes it,
the rows of each key are ranked by transaction id, descending in code-point order,
and the rows of rank 1 survive: the greatest id wins, every row tied on it stays,
and the marker ``DUP_`` is never consulted (``DUP_123`` beats ``123``).

Scale and skew
--------------
One key may hold a large share of all rows (a burst of copies, or a mass of rows
with NULL keys).  A window partitioned by the key would put such a group in one
task.  So the rows of each hash bucket of keys are counted first, which moves almost
no data; only keys of buckets that fit one task go through a window.  The others are
deduplicated with aggregates that Spark combines map-side before any shuffle:

* the winning id of each key is ``max(id)`` grouped by key (partial aggregation
  shrinks a hot key to one row per map task), and
* rows are kept by joining back on ``(key, id)``: the id spreads a hot key over
  many partitions, and adaptive skew-join splitting handles whatever remains
  (whole repeated rows of one id).

Counts of kept and removed rows never touch whole rows: they come from a
two-level aggregate, first per ``(key, id)``, then per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.functions.markers import is_marked, is_unmarked

BUSINESS_KEY = ("user_id", "amount", "ts")
ID_COLUMN = "transaction_id"
SPREAD_ABOVE = 10_000  # rows of a key that one task always takes


def _fresh(df: DataFrame, base: str) -> str:
    """A helper column name not already used by ``df``."""
    name = f"__{base}"
    while name in df.columns:
        name += "_"
    return name


def survivor_ids(df: DataFrame, keys=BUSINESS_KEY, id_col: str = ID_COLUMN) -> DataFrame:
    """The greatest id per key: ``(*keys, <best id>)`` with the best id named ``__best_id``."""
    return df.groupBy(*keys).agg(F.max(id_col).alias("__best_id"))


def keep_survivors(df: DataFrame, best: DataFrame, keys=BUSINESS_KEY, id_col: str = ID_COLUMN) -> DataFrame:
    """Rows of ``df`` whose id equals their key's best id in ``best`` (see ``survivor_ids``)."""
    renamed = {k: _fresh(df, f"k{i}") for i, k in enumerate(keys)}
    right = best.select(*[F.col(k).alias(renamed[k]) for k in keys], F.col("__best_id"))
    cond = [df[k].eqNullSafe(right[renamed[k]]) for k in keys]
    cond.append(df[id_col].eqNullSafe(right["__best_id"]))
    return df.join(right, cond, "inner").select(*[df[c] for c in df.columns])


def key_bucket(keys, partitions: int) -> Column:
    """The hash bucket of a row's key, one of 16 per shuffle partition."""
    return F.pmod(F.xxhash64(*keys), F.lit(16 * partitions))


def large_buckets(df: DataFrame, keys, partitions: int, spread_above: int) -> list:
    """The hash buckets of keys (``key_bucket``) with too many rows for one task: more than
    ``spread_above``, and more than a quarter of the rows an average task gets.

    Reads only the key columns and shuffles one row per bucket and task.  As each of these
    buckets holds a share of all rows, the list is never longer than 4 per partition.
    """
    sizes = df.groupBy(key_bucket(keys, partitions).alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    share = F.sum("rows").over(Window.partitionBy(F.lit(0))) / F.lit(4 * partitions)
    sizes = sizes.withColumn("limit", F.greatest(share, F.lit(spread_above)))
    return [r["bucket"] for r in sizes.where("rows > limit").select("bucket").collect()]


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deduplicate(df: DataFrame, keys=BUSINESS_KEY, id_col: str = ID_COLUMN, spread_above: int = SPREAD_ABOVE) -> DataFrame:
    """Keep, per key, every row whose id is the greatest of its key (ties kept).

    A window over the key finds the greatest id while each row moves once.  Keys with too
    many rows for one task (see ``large_buckets``) are joined to their greatest id instead.

    Idempotent: applying it to its own output returns the same rows.
    """
    n = shuffle_partitions(df)
    large = key_bucket(keys, n).isin(large_buckets(df, keys, n, spread_above))
    spread = df.where(large)  # without large keys, Spark drops this part from the plan
    best = _fresh(df, "best")
    kept = df.where(~large).withColumn(best, F.max(id_col).over(Window.partitionBy(*keys)))
    kept = kept.where(F.col(id_col).eqNullSafe(F.col(best))).drop(best)
    return kept.union(keep_survivors(spread, survivor_ids(spread, keys, id_col), keys, id_col))


def duplicate_rank(
    df: DataFrame,
    keys=BUSINESS_KEY,
    id_col: str = ID_COLUMN,
    output: str = "dupe_rank",
    partitions: int | None = None,
    spread_above: int = SPREAD_ABOVE,
) -> DataFrame:
    """Add ``output``: 1 + the number of rows of the same key with a strictly greater id.

    Equal ids share a rank and the next rank skips (1, 1, 3); a NULL id ranks last.

    A window over the key moves each row once, but ranks all rows of a key in one task.
    Keys with too many rows for that (see ``large_buckets``) are ranked by
    ``_rank_in_runs`` instead.
    """
    n = partitions or shuffle_partitions(df)
    large = large_buckets(df, keys, n, spread_above)
    by_id = Window.partitionBy(*keys).orderBy(F.col(id_col).desc_nulls_last())
    rank = F.rank().over(by_id).alias(output)
    if not large:
        return df.select("*", rank)
    in_large = key_bucket(keys, n).isin(large)
    spread = _rank_in_runs(df.where(in_large), keys, id_col, output, n)
    return df.where(~in_large).select("*", rank).union(spread)


def _rank_in_runs(df: DataFrame, keys, id_col: str, output: str, n: int) -> DataFrame:
    """``duplicate_rank`` for keys that hold a large share of all rows, as a distributed
    running count that splits a key over up to ``n`` tasks:

    1. rows are counted per ``(key, id)`` (combined map-side, so repeated ids of a
       hot key shrink before any shuffle);
    2. the counts are range-partitioned on ``(key, id descending)``, which splits a
       key with many ids over several partitions, each holding a contiguous run;
    3. inside each partition's run of a key, a running sum gives the rows with a
       greater id in that run;
    4. per key, the runs in lower partitions are added as an offset (a key spans at
       most ``n`` runs, so this window is small);
    5. the rank is joined back to the rows on ``(key, id)``.

    Needs a checkpoint folder (``spark.checkpoint.dir``) for step 2's layout.
    """
    counts = df.groupBy(*keys, id_col).agg(F.count(F.lit(1)).alias("__n"))
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(id_col).desc_nulls_last()]
    # The partition of each run is read twice below (running sums and offsets), so the
    # runs are checkpointed to the shared checkpoint folder: both reads then see one
    # layout, and a lost executor cannot change it.
    runs = counts.repartitionByRange(n, *order).withColumn("__part", F.spark_partition_id()).checkpoint(eager=True)
    in_run = Window.partitionBy("__part", *keys).orderBy(F.col(id_col).desc_nulls_last())
    runs = runs.withColumn(
        "__before",
        F.coalesce(F.sum("__n").over(in_run.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    totals = runs.groupBy("__part", *keys).agg(F.sum("__n").alias("__total"))
    earlier = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__part", *keys, F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__offset")
    )
    renamed = {k: f"__o{i}" for i, k in enumerate(keys)}
    off = offsets.select(F.col("__part").alias("__opart"), *[F.col(k).alias(renamed[k]) for k in keys], "__offset")
    cond = [runs["__part"] == off["__opart"]] + [runs[k].eqNullSafe(off[renamed[k]]) for k in keys]
    ranks = runs.join(off, cond, "inner").select(
        *keys, id_col, (F.lit(1) + F.col("__offset") + F.col("__before")).cast("int").alias(output)
    )
    back = {k: _fresh(df, f"r{i}") for i, k in enumerate((*keys, id_col))}
    right = ranks.select(*[F.col(c).alias(back[c]) for c in (*keys, id_col)], output)
    cond = [df[c].eqNullSafe(right[back[c]]) for c in (*keys, id_col)]
    return df.join(right, cond, "inner").select(*[df[c] for c in df.columns], right[output])


def deduplicate_single(df: DataFrame, keys=BUSINESS_KEY, id_col: str = ID_COLUMN) -> DataFrame:
    """Exactly one row per key: among unmarked ids (no ``DUP_`` prefix) if any, else
    among all, the row with the greatest id; rows tied on that id give any one.

    One aggregate with ``max_by`` over the whole row: it is combined map-side, so
    a hot key never gathers its rows in one task.
    """
    preference = F.struct(is_unmarked(id_col).alias("unmarked"), F.col(id_col).alias("id"))
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.groupBy(*keys).agg(F.max_by(row, preference).alias("__row")).select("__row.*")


def key_survivor_stats(df: DataFrame, keys=BUSINESS_KEY, id_col: str = ID_COLUMN) -> DataFrame:
    """Per key: ``n_rows``, ``n_kept`` (rows tied on the greatest id), ``survivor_id``
    and ``n_marked`` (rows with a ``DUP_`` id), from a two-level aggregate."""
    per_id = df.groupBy(*keys, id_col).agg(F.count(F.lit(1)).alias("_n"))
    return per_id.groupBy(*keys).agg(
        F.sum("_n").alias("n_rows"),
        F.max(id_col).alias("survivor_id"),
        # max_by skips NULL ids; a key whose ids are all NULL keeps all its rows.
        F.max_by("_n", F.col(id_col)).alias("_best_n"),
        F.sum(F.when(is_marked(id_col, "prefix"), F.col("_n")).otherwise(0)).alias("n_marked"),
    ).select(
        *keys,
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.coalesce(F.col("_best_n"), F.col("n_rows")).cast("bigint").alias("n_kept"),
        "survivor_id",
        F.col("n_marked").cast("bigint").alias("n_marked"),
    )


def removal_counts(df: DataFrame, keys=BUSINESS_KEY, id_col: str = ID_COLUMN) -> DataFrame:
    """One row: ``rows_kept`` and ``rows_removed`` by ``deduplicate``; they sum to the row count."""
    stats = key_survivor_stats(df, keys, id_col)
    return stats.agg(
        F.coalesce(F.sum("n_kept"), F.lit(0)).cast("bigint").alias("rows_kept"),
        F.coalesce(F.sum(F.col("n_rows") - F.col("n_kept")), F.lit(0)).cast("bigint").alias("rows_removed"),
    )
