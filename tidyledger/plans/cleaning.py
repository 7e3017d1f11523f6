"""The transaction cleaning job and the reports built on its stages.

The job reads transactions and users with declared schemas, reports each input's
row count and schema, preprocesses (quartiles, outlier filter, category, z-score,
user join), removes duplicates on the business key, writes the clean rows
(replacing earlier output) and appends one audit event with the number of rows
removed, also when that number is 0.

Two rule sets are offered.  ``intended=False`` reproduces the job as coded: the
negated-gap outlier filter and rank-based deduplication that keeps every row tied
on the greatest id.  ``intended=True`` applies what the job's description says:
drop rows outside the 1.5-IQR fences and keep exactly one row per key, preferring
an id without the ``DUP_`` marker.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidyledger.operators.dedup import deduplicate, deduplicate_single, key_survivor_stats
from tidyledger.operators.enrich import enrich_with_users, one_row_per_user, user_multiplicity
from tidyledger.operators.layout import chronological_sort, range_count, table_profile
from tidyledger.operators.monitoring import REMOVAL_GROUP, REMOVAL_STREAM
from tidyledger.operators.statistics import normalization_check as z_check
from tidyledger.plans.amounts import AS_CODED_FILTER_CTE, QUARTILES_CTE
from tidyledger.plans.preprocess import VARIANTS, PreprocessResult, preprocess_variant
from tidyledger.schemas import CLEAN_LANDED_SCHEMA, CLEAN_SCHEMA, LANDED_TXN_SCHEMA, LANDED_USERS_SCHEMA, TXN_SCHEMA, USERS_SCHEMA
from tidyledger.session import new_work_path
from tidyledger.sources import landing
from tidyledger.sources.audit_log import append_audit_event
from tidyledger.sources.csv_files import read_csv, write_csv
from tidyledger.sources.tables import read_landing_lines, read_txn, read_users, table_path

log = logging.getLogger(__name__)

# Preprocessed rows: as-coded filter, category, z-score (6 decimals) and the user join.
PREPROCESS_CTE = (
    AS_CODED_FILTER_CTE
    + """,
moments AS (SELECT avg(amount) AS m, stddev_samp(amount) AS sd FROM kept),
pre AS (
  SELECT k.user_id, k.transaction_id, k.amount, k.ts, k.merchant, k.channel, k.currency, k.memo,
         k.ingested_at, k.batch_id,
         CASE WHEN k.amount <= q1 THEN 'Low' WHEN k.amount <= q2 THEN 'Medium' ELSE 'High' END AS category,
         CASE WHEN sd IS NULL OR sd = 0 THEN NULL ELSE (k.amount - m) / sd + 0.0 END AS amount_normalized,
         u.credit_score, u.age
  FROM kept k CROSS JOIN quart CROSS JOIN moments JOIN txn_users u ON k.user_id = u.user_id
),
ranked_pre AS (
  SELECT *, rank() OVER (PARTITION BY user_id, amount, ts ORDER BY transaction_id DESC NULLS LAST) AS rk FROM pre
)"""
)

PREPROCESS_SQL = "WITH " + PREPROCESS_CTE + "\nSELECT * FROM pre"

CLEAN_TRANSACTIONS_SQL = "WITH " + PREPROCESS_CTE + "\nSELECT * EXCLUDE (rk) FROM ranked_pre WHERE rk = 1"

CHRONOLOGICAL_SORT_SQL = CLEAN_TRANSACTIONS_SQL + "\nORDER BY ts ASC NULLS FIRST, transaction_id ASC NULLS FIRST"

CATEGORY_COUNTS_SQL = (
    "WITH " + PREPROCESS_CTE + "\nSELECT category, count(*) AS n_rows FROM ranked_pre WHERE rk = 1 GROUP BY category"
)

STAGE_ROW_COUNTS_SQL = (
    "WITH "
    + PREPROCESS_CTE
    + """
SELECT (SELECT count(*) FROM txn) AS rows_in, (SELECT count(*) FROM kept) AS rows_filtered,
       (SELECT count(*) FROM pre) AS rows_joined, (SELECT count(*) FROM ranked_pre WHERE rk = 1) AS rows_clean,
       (SELECT count(*) FROM ranked_pre WHERE rk > 1) AS rows_removed"""
)

NORMALIZATION_CHECK_SQL = (
    "WITH "
    + AS_CODED_FILTER_CTE
    + """,
moments AS (SELECT avg(amount) AS m, stddev_samp(amount) AS sd FROM kept),
z AS (
  SELECT CASE WHEN sd IS NULL OR sd = 0 THEN NULL ELSE (k.amount - m) / sd END AS z
  FROM kept k CROSS JOIN moments JOIN txn_users u ON k.user_id = u.user_id
)
SELECT round(avg(z), 2) + 0.0 AS z_mean, round(stddev_samp(z), 2) + 0.0 AS z_stddev FROM z"""
)


# The intended job's choice per business key: the id kept (unmarked ids first, then
# the greatest) with the key's category and z-score.  The other columns of tied rows
# may come from any of them, so they are left out.
CLEAN_TRANSACTIONS_INTENDED_KEYS_SQL = (
    "WITH "
    + QUARTILES_CTE
    + """,
kept AS (
  SELECT txn.* FROM txn, quart
  WHERE amount IS NOT NULL AND NOT isnan(amount)
    AND amount >= q1 - 1.5 * (q3 - q1) AND amount <= q3 + 1.5 * (q3 - q1)
),
moments AS (SELECT avg(amount) AS m, stddev_samp(amount) AS sd FROM kept),
pre AS (
  SELECT k.user_id, k.amount, k.ts, k.transaction_id,
         CASE WHEN k.amount <= q1 THEN 'Low' WHEN k.amount <= q2 THEN 'Medium' ELSE 'High' END AS category,
         CASE WHEN sd IS NULL OR sd = 0 THEN NULL ELSE (k.amount - m) / sd + 0.0 END AS amount_normalized
  FROM kept k CROSS JOIN quart CROSS JOIN moments JOIN txn_users u ON k.user_id = u.user_id
)
SELECT user_id, amount, ts,
       coalesce(max(transaction_id) FILTER (WHERE NOT starts_with(transaction_id, 'DUP_')), max(transaction_id))
         AS transaction_id,
       any_value(category) AS category, any_value(amount_normalized) AS amount_normalized
FROM pre GROUP BY user_id, amount, ts"""
)


@dataclass
class CleaningReport:
    profile: list
    rows_in: int
    rows_filtered: int
    rows_joined: int
    rows_clean: int
    rows_removed: int
    output_path: str
    audit_path: str
    event: dict


def clean_frame(pre: PreprocessResult, intended: bool = False) -> DataFrame:
    """The deduplicated rows of a preprocessing result, joined to their users.

    Deduplication runs before the user join.  All rows of a business key share
    one user id, so the join keeps or drops a key's rows together and repeats
    each of them once per matching user row: deduplicating first gives the same
    rows as deduplicating the joined rows.  It lets the deduplication shuffle on
    the whole business key straight from the scan, instead of inheriting the
    join's partitioning by user, where one busy user would be one task.

    With ``intended``, one row per key is kept, and each user id is joined to a
    single user row, so a key still yields exactly one output row when a user is
    listed twice.
    """
    if intended:
        kept = deduplicate_single(pre.featured)
        return enrich_with_users(kept, one_row_per_user(pre.users), strategy=pre.join_strategy)
    return enrich_with_users(deduplicate(pre.featured), pre.users, strategy=pre.join_strategy)


def stage_counts(pre: PreprocessResult, intended: bool = False) -> DataFrame:
    """One row: ``rows_filtered``, ``rows_joined``, ``rows_clean`` and ``rows_removed``
    (joined minus clean, the number the audit event logs).

    Computed from per-key survivor counts rolled up per user and multiplied by
    each user's number of rows, so neither the join nor the deduplication is run
    again; the per-user roll-up is combined map-side, so a busy user is one row
    before any shuffle.
    """
    stats = key_survivor_stats(pre.featured)
    per_user = stats.groupBy("user_id").agg(
        F.sum("n_rows").alias("rows"),
        F.sum("n_kept").alias("kept"),
        F.count(F.lit(1)).alias("keys"),
    )
    joined = per_user.join(user_multiplicity(pre.users), "user_id", "left")
    m = F.coalesce(F.col("m"), F.lit(0))
    clean = F.when(m > 0, F.col("keys")).otherwise(0) if intended else F.col("kept") * m
    totals = joined.agg(
        F.sum("rows").alias("rows_filtered"),
        F.sum(F.col("rows") * m).alias("rows_joined"),
        F.sum(clean).alias("rows_clean"),
    )
    return totals.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_filtered", "rows_joined", "rows_clean")],
        F.coalesce(F.col("rows_joined") - F.col("rows_clean"), F.lit(0)).cast("bigint").alias("rows_removed"),
    )


def joined_row_count(pre: PreprocessResult) -> int:
    """Rows the user join produces from the filtered rows: per user, its filtered rows
    times its number of user rows.  Reads only the user id column of both tables."""
    per_user = pre.featured.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    joined = per_user.join(user_multiplicity(pre.users), "user_id")
    total = joined.agg(F.sum(F.col("rows") * F.col("m"))).first()[0]
    return int(total or 0)


def run_cleaning_job(
    spark: SparkSession, txn_path: str, users_path: str, output_path: str, audit_path: str, **options
) -> CleaningReport:
    """Run the whole cleaning job over Parquet tables; see the module docstring.

    ``options`` are those of ``clean_tables``.
    """
    txn = spark.read.schema(TXN_SCHEMA).parquet(txn_path)
    users = spark.read.schema(USERS_SCHEMA).parquet(users_path)
    return clean_tables(txn, users, output_path, audit_path, **options)


def clean_tables(
    txn: DataFrame,
    users: DataFrame,
    output_path: str,
    audit_path: str,
    *,
    intended: bool = False,
    variant: str = "basic",
    ranges: int | None = None,
    output_format: str = "parquet",
    log_group: str = REMOVAL_GROUP,
    log_stream: str = REMOVAL_STREAM,
) -> CleaningReport:
    """Clean ``txn`` and write the rows to ``output_path`` as ``parquet`` or headerless ``csv``.

    ``ranges`` is the number of amount ranges for the variants that lay rows out by amount;
    without it, the number of rows decides, so that a large job keeps all its tasks busy.
    """
    if output_format not in ("parquet", "csv"):
        raise ValueError(f"unknown output format {output_format!r}")
    profile = [r.asDict() for r in table_profile({"txn": txn, "txn_users": users}).collect()]
    for row in profile:
        log.info("input %(table_name)s: %(row_count)d rows; column %(position)d %(column_name)s %(data_type)s", row)

    outliers = "drop" if intended else "as_coded"
    layout = {}
    if "range_partitions" in VARIANTS[variant]:
        rows = next(r["row_count"] for r in profile if r["table_name"] == "txn")
        layout = {"range_partitions": ranges or range_count(rows)}
    with preprocess_variant(txn, users, variant, outliers=outliers, **layout) as pre:
        # The clean rows are counted while they are written, not by another pass.
        written = Observation("clean_rows")
        clean = clean_frame(pre, intended).observe(written, F.count(F.lit(1)).alias("rows"))
        if output_format == "csv":
            write_csv(clean, output_path)
        else:
            clean.write.mode("overwrite").parquet(output_path)
        rows_joined = joined_row_count(pre)
        rows_filtered = pre.moments.n
    rows_clean = int(written.get["rows"])
    rows_in = next(r["row_count"] for r in profile if r["table_name"] == "txn")
    removed = rows_joined - rows_clean
    event = append_audit_event(txn.sparkSession, audit_path, removed, log_group, log_stream).first().asDict()
    log.info("removed %d duplicate rows; %d clean rows written to %s", removed, rows_clean, output_path)
    return CleaningReport(
        profile, rows_in, rows_filtered, rows_joined, rows_clean, removed, output_path, audit_path, event
    )


def clean_landed_lines(
    lines: DataFrame, output_path: str, quarantine_path: str, audit_path: str, *, output_format: str = "csv", **options
) -> CleaningReport:
    """The cleaning job from landed lines of both feeds to comma-separated files.

    Rejected lines go to the table at ``quarantine_path``, with the first rule each fails.
    Accepted rows are written once under the shared work folder, because the job reads
    them several times.  ``options`` are those of ``clean_tables``.
    """
    spark = lines.sparkSession
    work = new_work_path(spark, "landed_tables")
    txn, users = landing.parse_transaction_lines(lines), landing.parse_user_lines(lines)
    landing.accepted_transactions(txn).write.parquet(f"{work}/txn")
    landing.accepted_users(users).write.parquet(f"{work}/users")
    rejected = landing.rejected_lines(txn).unionByName(landing.rejected_lines(users))
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return clean_tables(
        spark.read.schema(LANDED_TXN_SCHEMA).parquet(f"{work}/txn").drop("file_name", "line_no"),
        spark.read.schema(LANDED_USERS_SCHEMA).parquet(f"{work}/users").drop("file_name", "line_no"),
        output_path,
        audit_path,
        output_format=output_format,
        **options,
    )


def _clean_job_query(spark: SparkSession, root: str, intended: bool) -> DataFrame:
    work = new_work_path(spark, "clean_transactions_intended" if intended else "clean_transactions")
    report = run_cleaning_job(
        spark,
        table_path(root, "txn"),
        table_path(root, "txn_users"),
        f"{work}/clean",
        f"{work}/audit",
        intended=intended,
    )
    out = spark.read.schema(CLEAN_SCHEMA).parquet(report.output_path)
    return out


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning job as coded over the tables of ``root``; returns the written clean rows."""
    return _clean_job_query(spark, root, intended=False)


def clean_transactions_intended(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning job as its description intends; returns the written clean rows."""
    return _clean_job_query(spark, root, intended=True)


def clean_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning job over the landed files of both feeds; returns the comma-separated output read back."""
    work = new_work_path(spark, "clean_landed_files")
    clean_landed_lines(read_landing_lines(spark, root), f"{work}/clean", f"{work}/quarantine", f"{work}/audit")
    rows = read_csv(spark, f"{work}/clean", CLEAN_LANDED_SCHEMA)
    return rows.select("transaction_id", "user_id", *[c for c in rows.columns if c not in ("transaction_id", "user_id")])


def clean_rows(spark: SparkSession, root: str) -> DataFrame:
    """The clean rows as coded, without writing them or the audit event."""
    pre = preprocess_variant(read_txn(spark, root), read_users(spark, root), "basic")
    return clean_frame(pre)


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows per amount category."""
    return clean_rows(spark, root).groupBy("category").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def chronological_sort_report(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows in time order (NULL times first, then by id), sorted as the last step."""
    return chronological_sort(clean_rows(spark, root))


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts after each stage: input, outlier filter, user join, deduplication."""
    txn = read_txn(spark, root)
    pre = preprocess_variant(txn, read_users(spark, root), "basic")
    rows_in = txn.count()  # answered from the Parquet footers
    return stage_counts(pre).select(F.lit(rows_in).cast("bigint").alias("rows_in"), "*")


def normalization_check(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread of the z-scores after the user join, to two decimals."""
    pre = preprocess_variant(read_txn(spark, root), read_users(spark, root), "basic")
    return z_check(pre.frame)


def clean_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean rows as header-less CSV (replacing earlier output) and read them back."""
    path = f"{new_work_path(spark, 'clean_csv_export')}/csv"
    write_csv(clean_rows(spark, root), path)
    return read_csv(spark, path, CLEAN_SCHEMA)


def _preprocess_query(spark: SparkSession, root: str, variant: str) -> DataFrame:
    pre = preprocess_variant(read_txn(spark, root), read_users(spark, root), variant)
    if not pre.held:
        return pre.frame
    # Held rows serve the statistics pass and the output write; they are released
    # when the write ends and the written rows are returned.
    path = f"{new_work_path(spark, 'preprocess_' + variant)}/rows"
    with pre:
        pre.frame.write.mode("overwrite").parquet(path)
    return spark.read.schema(CLEAN_SCHEMA).parquet(path)


def preprocess_basic(spark: SparkSession, root: str) -> DataFrame:
    """Preprocessing with no layout hints."""
    return _preprocess_query(spark, root, "basic")


def preprocess_cached(spark: SparkSession, root: str) -> DataFrame:
    """Preprocessing that holds the filtered rows for the statistics pass and the output."""
    return _preprocess_query(spark, root, "cached")


def preprocess_broadcast(spark: SparkSession, root: str) -> DataFrame:
    """Preprocessing with the (size-checked) user table replicated to every task."""
    return _preprocess_query(spark, root, "broadcast")


def preprocess_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Preprocessing after splitting transactions into 3 ascending amount ranges."""
    return _preprocess_query(spark, root, "partitioned")


def preprocess_combined(spark: SparkSession, root: str) -> DataFrame:
    """Preprocessing with amount ranges, held filtered rows and a replicated user table."""
    return _preprocess_query(spark, root, "combined")
