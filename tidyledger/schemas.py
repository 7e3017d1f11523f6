"""Declared schemas of the tables the jobs read and write.

Reading with a declared schema avoids an inference pass over the data and pins the
column order and types the operators rely on.
"""

from pyspark.sql import types as T

TXN_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("memo", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("credit_score", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
    ]
)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("log_group", T.StringType()),
        T.StructField("log_stream", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("message", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# Output of the cleaning job: the user key first (it is the join key), then the
# remaining transaction columns, the two derived columns and the user attributes.
CLEAN_SCHEMA = T.StructType(
    [TXN_SCHEMA["user_id"]]
    + [f for f in TXN_SCHEMA.fields if f.name != "user_id"]
    + [
        T.StructField("category", T.StringType()),
        T.StructField("amount_normalized", T.DoubleType()),
        USERS_SCHEMA["credit_score"],
        USERS_SCHEMA["age"],
    ]
)

# One event of the audit log, as the deduplication step appends it.
AUDIT_EVENT_SCHEMA = T.StructType(AUDIT_SCHEMA.fields[:4])

# Typed rows parsed from landed transaction and user files.
LANDED_TXN_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("channel", T.StringType()),
    ]
)

LANDED_USERS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("credit_score", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
    ]
)

# Output of the cleaning job over landed files, which lack the loader's columns.
CLEAN_LANDED_SCHEMA = T.StructType([f for f in CLEAN_SCHEMA.fields if f.name not in ("currency", "memo", "ingested_at", "batch_id")])

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
