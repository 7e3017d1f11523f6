"""tidyledger: cleaning, deduplication and audit of transaction data on Apache Spark.

The library is a set of DataFrame-to-DataFrame operators (``operators``), column
expressions (``functions``), readers and writers (``sources``), composed batch jobs
(``plans``) and Structured Streaming jobs (``streaming``).  Every operator is
expressed with Spark's own DataFrame API so that Catalyst can prune columns, push
filters into the Parquet scan and plan shuffles and broadcasts.
"""

__version__ = "0.1.0"
