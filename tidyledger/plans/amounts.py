"""Reports on the amount distribution and the row-level amount operators.

Each function takes a session and a table folder and returns a DataFrame.  The
SQL constants state the same results in plain SQL over tables named ``txn`` and
``txn_users``; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyledger.operators import features, outliers, segments, spending
from tidyledger.operators.enrich import enrich_with_users, join_fanout
from tidyledger.operators.enrich import repeated_users as repeated_user_rows
from tidyledger.operators.enrich import unmatched_transactions as unmatched_rows
from tidyledger.operators.layout import range_partition as range_layout
from tidyledger.operators.layout import table_profile as profile_rows
from tidyledger.operators.quantiles import approx_quantiles, exact_quantiles
from tidyledger.operators.statistics import distribution_profile as profile_amounts
from tidyledger.operators.statistics import moments
from tidyledger.plans.preprocess import filter_amounts
from tidyledger.sources.tables import read_txn, read_users

# Exact discrete quartiles: the value at rank ceil(p * n) of the valid amounts.
QUARTILES_CTE = """
valid AS (SELECT amount AS x FROM txn WHERE amount IS NOT NULL AND NOT isnan(amount)),
cnt AS (SELECT count(*) AS n FROM valid),
ranked AS (SELECT x, row_number() OVER (ORDER BY x) AS rn FROM valid),
quart AS (
  SELECT
    (SELECT x FROM ranked WHERE rn = (SELECT greatest(1, ceil(0.25 * n)) FROM cnt)) AS q1,
    (SELECT x FROM ranked WHERE rn = (SELECT greatest(1, ceil(0.50 * n)) FROM cnt)) AS q2,
    (SELECT x FROM ranked WHERE rn = (SELECT greatest(1, ceil(0.75 * n)) FROM cnt)) AS q3,
    (SELECT n FROM cnt) AS n
)"""

# Rows passing the outlier filter as the job codes it (negated quartile gap).
AS_CODED_FILTER_CTE = (
    QUARTILES_CTE
    + """,
kept AS (
  SELECT txn.* FROM txn, quart
  WHERE amount IS NOT NULL AND NOT isnan(amount)
    AND (amount < q1 - 1.5 * (q1 - q3) OR amount > q3 + 1.5 * (q1 - q3))
)"""
)

EXACT_QUARTILES_SQL = "WITH " + QUARTILES_CTE + "\nSELECT q1, q2, q3, n FROM quart"

IQR_FENCES_SQL = (
    "WITH "
    + QUARTILES_CTE
    + """
SELECT q1, q3, q3 - q1 AS iqr,
       q1 - 1.5 * (q1 - q3) AS lower_as_coded, q3 + 1.5 * (q1 - q3) AS upper_as_coded,
       q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM quart"""
)

AMOUNT_MEAN_SQL = "WITH " + AS_CODED_FILTER_CTE + "\nSELECT avg(amount) AS mean, count(*) AS n_rows FROM kept"

AMOUNT_STDDEV_SQL = "WITH " + AS_CODED_FILTER_CTE + "\nSELECT stddev_samp(amount) AS stddev FROM kept"

DISTRIBUTION_PROFILE_SQL = (
    "WITH "
    + QUARTILES_CTE
    + """
SELECT max(x) AS max_amount, min(x) AS min_amount, avg(x) AS mean,
       stddev_samp(x) AS stddev,
       (SELECT q1 FROM quart) AS q1, (SELECT q2 FROM quart) AS q2, (SELECT q3 FROM quart) AS q3,
       count(*) AS n
FROM valid"""
)

OUTLIER_FILTER_AS_CODED_SQL = "WITH " + AS_CODED_FILTER_CTE + "\nSELECT * FROM kept"

OUTLIER_FILTER_DROP_SQL = (
    "WITH "
    + QUARTILES_CTE
    + """
SELECT txn.* FROM txn, quart
WHERE amount IS NOT NULL AND NOT isnan(amount)
  AND amount >= q1 - 1.5 * (q3 - q1) AND amount <= q3 + 1.5 * (q3 - q1)"""
)

QUANTILE_CATEGORY_SQL = (
    "WITH "
    + QUARTILES_CTE
    + """
SELECT txn.*,
       CASE WHEN amount IS NULL OR isnan(amount) THEN NULL
            WHEN amount <= q1 THEN 'Low' WHEN amount <= q2 THEN 'Medium' ELSE 'High' END AS category
FROM txn, quart"""
)

ZSCORE_NORMALIZE_SQL = """
WITH s AS (
  SELECT avg(amount) AS m, stddev_samp(amount) AS sd FROM txn
  WHERE amount IS NOT NULL AND NOT isnan(amount)
)
SELECT txn.*,
       CASE WHEN amount IS NULL OR isnan(amount) OR sd IS NULL OR sd = 0 THEN NULL
            ELSE (amount - m) / sd END AS amount_normalized
FROM txn, s"""

ENRICH_JOIN_SQL = """
SELECT t.user_id, t.transaction_id, t.amount, t.ts, t.merchant, t.channel, t.currency, t.memo,
       t.ingested_at, t.batch_id, u.credit_score, u.age
FROM txn t JOIN txn_users u ON t.user_id = u.user_id"""

UNMATCHED_TRANSACTIONS_SQL = """
SELECT t.*, CASE WHEN t.user_id IS NULL THEN 'null_user' ELSE 'unknown_user' END AS reason
FROM txn t
WHERE NOT EXISTS (SELECT 1 FROM txn_users u WHERE u.user_id = t.user_id)"""

REPEATED_USERS_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT (credit_score, age)) AS n_versions
FROM txn_users GROUP BY user_id HAVING count(*) > 1"""

TABLE_PROFILE_SQL = """
SELECT 'txn' AS table_name, column_name, CAST(position AS INTEGER) AS position, data_type,
       (SELECT count(*) FROM txn) AS row_count
FROM (VALUES ('transaction_id', 1, 'string'), ('user_id', 2, 'string'), ('amount', 3, 'double'),
             ('ts', 4, 'timestamp'), ('merchant', 5, 'string'), ('channel', 6, 'string'),
             ('currency', 7, 'string'), ('memo', 8, 'string'), ('ingested_at', 9, 'timestamp'),
             ('batch_id', 10, 'bigint')) AS c(column_name, position, data_type)
UNION ALL
SELECT 'txn_users', column_name, CAST(position AS INTEGER), data_type, (SELECT count(*) FROM txn_users)
FROM (VALUES ('user_id', 1, 'string'), ('credit_score', 2, 'int'), ('age', 3, 'int')) AS c(column_name, position, data_type)"""

RANGE_PARTITION_SQL = "SELECT * FROM txn"

USER_JOIN_SKEW_REPORT_SQL = """
WITH per_user AS (SELECT user_id, count(*) AS n_txn FROM txn GROUP BY user_id),
     m AS (SELECT user_id, count(*) AS m FROM txn_users WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT p.user_id, p.n_txn, p.n_txn / (SELECT count(*) FROM txn) AS share,
       coalesce(m.m, 0) AS user_rows, p.n_txn * coalesce(m.m, 0) AS joined_rows
FROM per_user p LEFT JOIN m ON p.user_id = m.user_id"""


# The user's score and age are left out: any row of a user listed twice may give them.
USER_SPEND_PROFILE_SQL = (
    "WITH "
    + QUARTILES_CTE
    + """,
purchases AS (
  SELECT DISTINCT user_id, amount, ts, upper(currency) AS currency FROM txn
  WHERE amount IS NOT NULL AND NOT isnan(amount) AND user_id IN (SELECT user_id FROM txn_users)
)
SELECT user_id, currency, count(*) AS purchases, round(sum(amount), 2) AS amount_total,
       count(*) FILTER (WHERE amount <= q1) AS low, count(*) FILTER (WHERE amount > q1 AND amount <= q2) AS medium,
       count(*) FILTER (WHERE amount > q1 AND amount > q2) AS high, min(ts) AS first_ts, max(ts) AS last_ts
FROM purchases, quart GROUP BY user_id, currency"""
)


def _quartiles(spark: SparkSession, root: str):
    return exact_quantiles(read_txn(spark, root), "amount", (0.25, 0.5, 0.75))


def exact_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact discrete quartiles of all valid transaction amounts, with their count."""
    q = _quartiles(spark, root)
    return spark.createDataFrame([(q[0], q[1], q[2], q.n)], "q1 double, q2 double, q3 double, n bigint")


def approx_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles (rank error at most n/10000), each a value present in the data."""
    return approx_quantiles(read_txn(spark, root), "amount", (0.25, 0.5, 0.75), accuracy=10_000)


def iqr_fences(spark: SparkSession, root: str) -> DataFrame:
    """Quartile fences, as the job computes them and as intended."""
    q = _quartiles(spark, root)
    f = outliers.iqr_fences(q[0], q[2])
    return spark.createDataFrame(
        [(f.q1, f.q3, f.iqr, f.lower_as_coded, f.upper_as_coded, f.lower, f.upper)],
        "q1 double, q3 double, iqr double, lower_as_coded double, upper_as_coded double, lower double, upper double",
    )


def _as_coded(spark: SparkSession, root: str) -> DataFrame:
    txn = read_txn(spark, root)
    q = exact_quantiles(txn, "amount", (0.25, 0.5, 0.75))
    return outliers.outlier_filter_as_coded(txn, outliers.iqr_fences(q[0], q[2]))


def amount_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean amount of the rows passing the as-coded outlier filter, with their count."""
    m = filter_amounts(read_txn(spark, root), "as_coded")[3]
    df = spark.createDataFrame([(m.mean, m.n)], "mean double, n_rows bigint")
    return df


def amount_stddev(spark: SparkSession, root: str) -> DataFrame:
    """Sample standard deviation of the amounts passing the as-coded outlier filter."""
    m = filter_amounts(read_txn(spark, root), "as_coded")[3]
    return spark.createDataFrame([(m.stddev,)], "stddev double")


def distribution_profile(spark: SparkSession, root: str) -> DataFrame:
    """Extremes, mean, spread and quartiles of all valid amounts."""
    return profile_amounts(read_txn(spark, root), "amount")


def outlier_filter_as_coded(spark: SparkSession, root: str) -> DataFrame:
    """Transactions passing the job's negated-gap outlier filter."""
    return _as_coded(spark, root)


def outlier_filter_drop(spark: SparkSession, root: str) -> DataFrame:
    """Transactions inside the 1.5-IQR fences."""
    txn = read_txn(spark, root)
    q = exact_quantiles(txn, "amount", (0.25, 0.5, 0.75))
    return outliers.outlier_filter_drop(txn, outliers.iqr_fences(q[0], q[2]))


def quantile_category(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction with its amount category."""
    txn = read_txn(spark, root)
    q = exact_quantiles(txn, "amount", (0.25, 0.5, 0.75))
    return features.quantile_category(txn, q[0], q[1])


def zscore_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction with the z-score of its amount against the whole table."""
    txn = read_txn(spark, root)
    m = moments(txn, "amount")
    return features.zscore_normalize(txn, m.mean, m.stddev)


def enrich_join(spark: SparkSession, root: str) -> DataFrame:
    """Transactions with their user's credit score and age (exact inner join)."""
    return enrich_with_users(read_txn(spark, root), read_users(spark, root), strategy="auto")


def enrich_broadcast_join(spark: SparkSession, root: str) -> DataFrame:
    """The user join with the size-checked user table replicated to every task."""
    return enrich_with_users(read_txn(spark, root), read_users(spark, root), strategy="broadcast")


def unmatched_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions the user join drops, with the reason."""
    return unmatched_rows(read_txn(spark, root), read_users(spark, root))


def repeated_users(spark: SparkSession, root: str) -> DataFrame:
    """User ids listed more than once in the user table."""
    return repeated_user_rows(read_users(spark, root))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count and schema of the transaction and user tables, one row per column."""
    return profile_rows({"txn": read_txn(spark, root), "txn_users": read_users(spark, root)})


def range_partition(spark: SparkSession, root: str) -> DataFrame:
    """Transactions laid out in 3 partitions of ascending amount ranges, each read by several tasks if large."""
    txn = read_txn(spark, root)
    return range_layout(txn, 3, "amount", rows=txn.count())  # counted from the Parquet footers


def user_join_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Per user: transactions, share of all transactions, user rows and joined rows."""
    return join_fanout(read_txn(spark, root), read_users(spark, root))


def user_spend_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per known user and currency: purchases, their total and amount categories, beside score and age."""
    txn = read_txn(spark, root)
    q = exact_quantiles(txn, "amount", (0.25, 0.5))
    return spending.user_spending(txn, read_users(spark, root), q[0], q[1])


def user_segments(spark: SparkSession, root: str) -> DataFrame:
    """Users in five segments by their number of purchases, share of high amounts, score and age."""
    txn = read_txn(spark, root)
    (median,) = exact_quantiles(txn, "amount", (0.5,))
    return segments.user_segments(segments.buying_habits(txn, read_users(spark, root), median))
