"""Users grouped by how they buy."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.operators.enrich import one_row_per_user

TRAITS = ("purchases_log", "high_share", "credit_score", "age")


def buying_habits(txn: DataFrame, users: DataFrame, q2: float | None) -> DataFrame:
    """Per user with a purchase, a score and an age: ``purchases`` and ``high_share``, those above ``q2``.

    Rows equal in user, amount and time are one purchase; those without an amount are none.
    """
    valid = txn.where("amount is not null and not isnan(amount) and user_id is not null")
    habits = valid.select("user_id", "amount", "ts").distinct().groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchases"), (F.count_if(F.col("amount") > F.lit(q2)) / F.count(F.lit(1))).alias("high_share")
    )
    known = users.where("credit_score is not null and age is not null")
    return habits.join(one_row_per_user(known), "user_id").select("user_id", "purchases", "high_share", "credit_score", "age")


def user_segments(habits: DataFrame, segments: int = 5, tries: int = 10) -> DataFrame:
    """Add ``segment``, from 1 on: users nearest to the same centre, which is the mean of its users.

    Users are compared by the logarithm of their purchases, the share of high amounts, score
    and age, each scaled to mean 0 and deviation 1.  If there are fewer different users than
    ``segments``, each kind of user is a segment.  Where the random first centres leave a
    segment empty, others are tried, up to ``tries`` times.
    """
    rows = habits.withColumn("purchases_log", F.log("purchases")).checkpoint()
    wanted = rows.select(*TRAITS).distinct().limit(segments).count()
    if not wanted:
        return habits.withColumn("segment", F.lit(None).cast("int"))
    steps = [VectorAssembler(inputCols=[*TRAITS], outputCol="traits"), StandardScaler(inputCol="traits", outputCol="scaled", withMean=True)]
    scaled = Pipeline(stages=steps).fit(rows).transform(rows).select(*habits.columns, "scaled").checkpoint()
    for seed in range(tries):  # the row solver also works with fewer centres than asked for
        means = KMeans(featuresCol="scaled", predictionCol="nearest", k=max(2, segments), solver="row", maxIter=200, tol=1e-6, seed=seed)
        found = means.fit(scaled).transform(scaled)
        if found.select("nearest").distinct().count() == wanted:
            break
    return found.select(*habits.columns, (F.col("nearest") + 1).alias("segment"))
