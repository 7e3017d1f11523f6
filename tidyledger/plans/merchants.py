"""Reports on merchants; each is a function of ``(spark, table_folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyledger.operators import merchants
from tidyledger.sources.tables import read_txn

MERCHANT_OUTLIERS_SQL = """
WITH rows AS (
  SELECT *, lower(trim(merchant, ' ')) AS name FROM txn
  WHERE merchant IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
), ranked AS (
  SELECT name, amount, row_number() OVER (PARTITION BY name ORDER BY amount) AS r, count(*) OVER (PARTITION BY name) AS n FROM rows
), quartiles AS (
  SELECT name, min(amount) FILTER (4 * r >= n) AS q1, min(amount) FILTER (4 * r >= 3 * n) AS q3 FROM ranked GROUP BY name
), fences AS (
  SELECT name, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM quartiles
)
SELECT transaction_id, user_id, amount, ts, merchant, lower, upper
FROM rows JOIN fences USING (name) WHERE amount < lower OR amount > upper
"""


def merchant_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose amount is unusual for their merchant, with the merchant's fences."""
    found = merchants.merchant_outliers(read_txn(spark, root).select("transaction_id", "user_id", "amount", "ts", "merchant"))
    return found.select("transaction_id", "user_id", "amount", "ts", "merchant", "lower", "upper")


MERCHANT_SPELLINGS_SQL = """
WITH names AS (
  SELECT merchant AS name, lower(trim(merchant, ' ')) AS t, count(*) AS n FROM txn WHERE merchant IS NOT NULL GROUP BY merchant
), sets AS (
  SELECT name, n, list_distinct([substr(t, i, 3) FOR i IN range(1, greatest(length(t) - 1, 2))]) AS runs FROM names WHERE t <> ''
), pairs AS (
  SELECT a.name AS name_a, b.name AS name_b, len(list_intersect(a.runs, b.runs)) AS both_,
    len(a.runs) + len(b.runs) AS sizes, a.n AS rows_a, b.n AS rows_b
  FROM sets a JOIN sets b ON a.name < b.name
)
SELECT name_a, name_b, both_ / (sizes - both_) AS similarity, rows_a, rows_b
FROM pairs WHERE both_ / (sizes - both_) >= 0.75
"""


def merchant_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of merchant names that are probably spellings of one merchant, with their numbers of rows."""
    names = read_txn(spark, root).where("merchant is not null").groupBy(F.col("merchant").alias("name")).agg(F.count("*").alias("n"))
    names = names.checkpoint()
    pairs = merchants.similar_names(names.select("name"))
    for side in "ab":
        pairs = pairs.join(names.select(F.col("name").alias(f"name_{side}"), F.col("n").alias(f"rows_{side}")), f"name_{side}")
    return pairs.select("name_a", "name_b", "similarity", "rows_a", "rows_b")
