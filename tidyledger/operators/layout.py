"""Row layout and order: profiling, amount-range partitioning and the final sort."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_profile(tables: dict) -> DataFrame:
    """One row per column of each named table: ``table_name``, ``column_name``,
    ``position`` (1-based), ``data_type`` (simple type name) and ``row_count``.

    The row count is one aggregate per table (answered from Parquet footers when
    the table is a plain scan); the column rows come from the schema.
    """
    frames = []
    for name, df in tables.items():
        columns = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
            )
            for i, field in enumerate(df.schema.fields)
        ]
        frames.append(
            df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .select(F.explode(F.array(*columns)).alias("c"), "row_count")
            .select("c.*", "row_count")
        )
    return reduce(DataFrame.unionByName, frames)


def range_count(rows: int, rows_per_range: int = 2_000_000) -> int:
    """How many ranges keep a range of a table of ``rows`` rows small enough for a task; three at least."""
    return max(3, -(-rows // rows_per_range))


def range_partition(
    df: DataFrame, partitions: int = 3, column: str = "amount", *, rows: int = 0, rows_per_task: int = 2_000_000
) -> DataFrame:
    """Rows unchanged, laid out in ``partitions`` ascending ranges of ``column``.

    Boundaries come from a sample of the column; every value in a lower range
    is at most every value in a higher one.  Each range is one task's partition.  When
    ``rows``, the size of the table, is too large for that, each range is an equal number
    of consecutive partitions, themselves in ascending order.
    """
    tasks = max(1, -(-rows // (partitions * rows_per_task)))
    return df.repartitionByRange(partitions * tasks, F.col(column).asc_nulls_first())


def chronological_sort(df: DataFrame, time_col: str = "ts", id_col: str = "transaction_id") -> DataFrame:
    """Global sort by time ascending (NULL first), then id ascending; apply it last."""
    return df.orderBy(F.col(time_col).asc_nulls_first(), F.col(id_col).asc_nulls_first())
