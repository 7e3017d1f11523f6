"""Reports on what the cleaning job makes of its input; each is a function of ``(spark, table_folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyledger.operators import fate, spending
from tidyledger.operators.outliers import iqr_fences
from tidyledger.operators.quantiles import exact_quantiles
from tidyledger.plans.amounts import QUARTILES_CTE
from tidyledger.plans.cleaning import CLEAN_TRANSACTIONS_SQL, clean_rows
from tidyledger.sources.tables import read_txn, read_users

TRANSACTION_FATE_SQL = (
    "WITH "
    + QUARTILES_CTE
    + """,
traced AS (
  SELECT txn.*, amount IS NULL OR isnan(amount) AS no_amount,
    coalesce(amount < q1 - 1.5 * (q1 - q3) OR amount > q3 + 1.5 * (q1 - q3), false) AS passes,
    coalesce(amount BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1), false) AS passes_intended,
    user_id IS NOT NULL AND user_id IN (SELECT user_id FROM txn_users WHERE user_id IS NOT NULL) AS known,
    first_value(transaction_id) OVER as_coded AS best_id,
    first_value(transaction_id) OVER intended AS single_id,
    row_number() OVER intended AS place
  FROM txn CROSS JOIN quart
  WINDOW as_coded AS (PARTITION BY user_id, amount, ts ORDER BY transaction_id DESC),
    intended AS (PARTITION BY user_id, amount, ts ORDER BY starts_with(transaction_id, 'DUP_'), transaction_id DESC)
), fates AS (
  SELECT *,
    CASE WHEN no_amount THEN 'no_amount' WHEN NOT passes THEN 'outlier' WHEN NOT known THEN 'no_user'
      WHEN transaction_id = best_id THEN 'kept' ELSE 'duplicate' END AS fate,
    CASE WHEN no_amount THEN 'no_amount' WHEN NOT passes_intended THEN 'outlier' WHEN NOT known THEN 'no_user'
      WHEN place = 1 THEN 'kept' ELSE 'duplicate' END AS intended_fate
  FROM traced
)
SELECT transaction_id, user_id, amount, ts,
  fate, CASE WHEN fate IN ('kept', 'duplicate') THEN best_id END AS kept_id,
  intended_fate, CASE WHEN intended_fate IN ('kept', 'duplicate') THEN single_id END AS intended_kept_id
FROM fates
"""
)


def transaction_fate(spark: SparkSession, root: str) -> DataFrame:
    """Whether the cleaning job keeps each transaction, or why not, as coded and as intended."""
    txn = read_txn(spark, root)
    q = exact_quantiles(txn, "amount", (0.25, 0.75))
    return fate.transaction_fate(txn, read_users(spark, root), iqr_fences(q[0], q[1]))


CLEAN_SPEND_REPORT_SQL = (
    "WITH clean AS (SELECT upper(currency) AS currency, category, CAST(floor(age / 10) * 10 AS INT) AS age_from, "
    "CAST(floor(credit_score / 100) * 100 AS INT) AS credit_from, user_id, amount FROM ("
    + CLEAN_TRANSACTIONS_SQL
    + """))
SELECT currency,
  coalesce(nullif(concat_ws('+', CASE WHEN grouping(category) = 0 THEN 'category' END,
    CASE WHEN grouping(age_from) = 0 THEN 'age_from' END, CASE WHEN grouping(credit_from) = 0 THEN 'credit_from' END), ''), 'all') AS level,
  category, age_from, credit_from, count(*) AS transactions, count(DISTINCT user_id) AS users, round(sum(amount), 2) AS amount_total
FROM clean GROUP BY currency, CUBE (category, age_from, credit_from)
"""
)


def clean_spend_report(spark: SparkSession, root: str) -> DataFrame:
    """Clean transactions per currency by amount category, age group and credit score band, with every subtotal."""
    return spending.spend_report(clean_rows(spark, root))
