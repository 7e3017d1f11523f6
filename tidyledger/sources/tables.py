"""Readers for the Parquet tables of a table folder.

A table folder holds one ``<name>.parquet`` per table.  Every reader applies the
declared schema, so no pass is spent on inference and column order is fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyledger.schemas import AUDIT_SCHEMA, LANDING_SCHEMA, TXN_SCHEMA, USERS_SCHEMA

TABLE_SCHEMAS = {
    "txn": TXN_SCHEMA,
    "txn_users": USERS_SCHEMA,
    "audit_events": AUDIT_SCHEMA,
    "landing_lines": LANDING_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of folder ``root`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_txn(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "txn")


def read_users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "txn_users")


def read_audit_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "audit_events")


def read_landing_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_lines")
