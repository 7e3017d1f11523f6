"""Session settings and the shared work folder.

Jobs that write intermediate or output tables without an explicit path put them
under the folder the cluster names in ``spark.checkpoint.dir``: it is shared by all
executors, so a lost executor never takes written data with it.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the operators are designed for.  Adaptive execution re-plans joins and
# aggregations from measured shuffle sizes, coalesces small partitions and splits
# skewed join partitions (one user can own a large share of all transactions).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def scale_conf(
    input_bytes: int,
    *,
    scan_partition_bytes: int = 256 * 1024 * 1024,
    input_bytes_per_shuffle_partition: int = 2 * 1024 * 1024 * 1024,
    max_shuffle_partitions: int = 50_000,
) -> dict:
    """Scan and shuffle settings for an input of ``input_bytes`` of Parquet.

    Scans split files into ``scan_partition_bytes`` tasks.  Shuffles start with one
    partition per ``input_bytes_per_shuffle_partition`` of input (the shuffled rows
    of a columnar scan are a few times larger than its compressed bytes), capped so
    the map-by-reduce block count stays manageable; adaptive execution then
    coalesces small partitions and splits skewed join partitions.
    """
    partitions = min(max_shuffle_partitions, max(200, -(-input_bytes // input_bytes_per_shuffle_partition)))
    return {
        "spark.sql.files.maxPartitionBytes": str(scan_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(scan_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * scan_partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "tidyledger", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Without one, a session whose tasks all run in this process gets a new temporary
    folder, and any other raises.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:  # a remote (Spark Connect) session has no SparkContext here
        current = None
    if current:
        return current.rstrip("/")
    if current is None and re.fullmatch(r"local(\[[^,]*(,\d+)?\])?", spark.conf.get("spark.master", "")):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no shared work folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder all executors can reach"
    )


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared work folder for one run of job ``name``."""
    return f"{checkpoint_dir(spark)}/tidyledger/{name}/{uuid.uuid4().hex}"
