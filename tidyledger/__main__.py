"""Command line for the batch and streaming jobs, for use with ``spark-submit`` or ``python -m tidyledger``.

    python -m tidyledger clean --txn T --users U --output O --audit A [--intended] [--variant V] [--csv]
    python -m tidyledger clean-files --txn T --users U --output O --quarantine Q --audit A
    python -m tidyledger merge --txn T --store S [--batches-per-commit N]
    python -m tidyledger load --lines L --feed transactions --accepted A --quarantine Q
    python -m tidyledger stream JOB --source S --output O [O2] --checkpoint C [--every "1 minute"]

``stream`` runs one of the jobs ``alarm``, ``audit``, ``landing`` (accepted rows and
quarantine as outputs) and ``merge``.  Without ``--every`` it takes in what has arrived
and ends; with it, it keeps running.

The session comes from ``SparkSession.builder``, so cluster settings (master,
``spark.checkpoint.dir``, memory) are given to ``spark-submit`` as usual.
"""

from __future__ import annotations

import argparse
import json

from tidyledger.plans.cleaning import clean_landed_lines, run_cleaning_job
from tidyledger.plans.landing import load_landed_files
from tidyledger.plans.preprocess import VARIANTS
from tidyledger.schemas import LANDING_SCHEMA, TXN_SCHEMA
from tidyledger.session import build_session
from tidyledger.sources.dedup_store import merge_batches
from tidyledger.sources.landing import read_landed_text
from tidyledger.streaming.alarm import start_removal_alarm
from tidyledger.streaming.clean import start_landed_clean
from tidyledger.streaming.ingest import start_audit_ingest, start_landing_ingest
from tidyledger.streaming.merge import start_batch_merge

# Streaming jobs by name, each with the number of outputs it writes.
STREAMS = {
    "alarm": (start_removal_alarm, 1),
    "audit": (start_audit_ingest, 1),
    "clean": (start_landed_clean, 2),
    "landing": (start_landing_ingest, 2),
    "merge": (start_batch_merge, 1),
}


def _cleaning_summary(report) -> dict:
    return {
        "rows_in": report.rows_in,
        "rows_filtered": report.rows_filtered,
        "rows_joined": report.rows_joined,
        "rows_clean": report.rows_clean,
        "rows_removed": report.rows_removed,
        "audit_message": report.event["message"],
    }


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tidyledger")
    jobs = parser.add_subparsers(dest="job", required=True)

    clean = jobs.add_parser("clean", help="run the cleaning job")
    clean.add_argument("--txn", required=True, help="transactions (Parquet)")
    clean.add_argument("--users", required=True, help="users (Parquet)")
    clean.add_argument("--output", required=True, help="folder for the clean rows (replaced)")
    clean.add_argument("--audit", required=True, help="audit table to append the removal event to")
    clean.add_argument("--intended", action="store_true", help="drop true outliers, keep one row per key")
    clean.add_argument("--variant", default="basic", choices=sorted(VARIANTS))
    clean.add_argument("--ranges", type=int, help="amount ranges of the partitioned variants (default: by the number of rows)")
    clean.add_argument("--csv", action="store_true", help="write comma-separated files instead of Parquet")

    files = jobs.add_parser("clean-files", help="run the cleaning job from delimited text files to delimited text files")
    files.add_argument("--txn", required=True, help="transaction files (comma-separated, with header)")
    files.add_argument("--users", required=True, help="user files (semicolon-separated, with header)")
    files.add_argument("--output", required=True, help="folder for the clean rows (replaced)")
    files.add_argument("--quarantine", required=True, help="table for rejected lines (replaced)")
    files.add_argument("--audit", required=True, help="audit table to append the removal event to")

    merge = jobs.add_parser("merge", help="merge load batches into the deduplicated store")
    merge.add_argument("--txn", required=True, help="transactions (Parquet) holding the load batches")
    merge.add_argument("--store", required=True, help="root folder of the store")
    merge.add_argument("--batches-per-commit", type=int)

    load = jobs.add_parser("load", help="parse landed lines into typed rows and a quarantine")
    load.add_argument("--lines", required=True, help="landed lines (Parquet)")
    load.add_argument("--feed", required=True, choices=["transactions", "users"])
    load.add_argument("--accepted", required=True)
    load.add_argument("--quarantine", required=True)

    stream = jobs.add_parser("stream", help="run a streaming job")
    stream.add_argument("stream", choices=sorted(STREAMS))
    stream.add_argument("--source", required=True, help="folder that receives Parquet files")
    stream.add_argument("--output", required=True, nargs="+", help="output folders of the job")
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--every", help="keep running, with a micro-batch at this interval")

    args = parser.parse_args(argv)
    if args.job == "stream" and len(args.output) != STREAMS[args.stream][1]:
        parser.error(f"{args.stream} writes {STREAMS[args.stream][1]} output(s)")
    spark = build_session(app_name=f"tidyledger-{args.job}")
    if args.job == "clean":
        report = run_cleaning_job(
            spark,
            args.txn,
            args.users,
            args.output,
            args.audit,
            intended=args.intended,
            variant=args.variant,
            ranges=args.ranges,
            output_format="csv" if args.csv else "parquet",
        )
        summary = _cleaning_summary(report)
    elif args.job == "clean-files":
        lines = read_landed_text(spark, args.txn, "transactions").union(read_landed_text(spark, args.users, "users"))
        summary = _cleaning_summary(clean_landed_lines(lines, args.output, args.quarantine, args.audit))
    elif args.job == "stream":
        start = STREAMS[args.stream][0]
        started = start(
            spark, args.source, *args.output, args.checkpoint, available_now=not args.every, processing_time=args.every
        )
        for query in started if isinstance(started, tuple) else (started,):
            query.awaitTermination()
        summary = {"stream": args.stream, "output": args.output}
    elif args.job == "merge":
        txn = spark.read.schema(TXN_SCHEMA).parquet(args.txn)
        store = merge_batches(spark, txn, args.store, batches_per_commit=args.batches_per_commit)
        state = store.state()
        summary = {"last_commit": state.last_commit, "batches_applied": len(state.applied_batches)}
    else:
        lines = spark.read.schema(LANDING_SCHEMA).parquet(args.lines)
        result = load_landed_files(lines, args.feed, args.accepted, args.quarantine)
        summary = {"accepted": result.accepted_path, "quarantine": result.quarantine_path}
    print(json.dumps(summary))


if __name__ == "__main__":
    main()
