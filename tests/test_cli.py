"""The command line runs the cleaning job and the streaming jobs and reports what they did."""

from __future__ import annotations

import json
import os

import pytest

from tests.conftest import table_root
from tidyledger.__main__ import main
from tidyledger.sources.tables import read_table


def test_clean_job_from_the_command_line(spark, scratch, capsys):
    root = table_root("sf0.001")
    main(
        [
            "clean",
            "--txn", os.path.join(root, "txn.parquet"),
            "--users", os.path.join(root, "txn_users.parquet"),
            "--output", f"{scratch}/clean",
            "--audit", f"{scratch}/audit",
        ]
    )
    summary = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert summary["rows_removed"] == summary["rows_joined"] - summary["rows_clean"]
    assert summary["audit_message"] == '{"removedDupes": %d}' % summary["rows_removed"]
    assert spark.read.parquet(f"{scratch}/clean").count() == summary["rows_clean"]


@pytest.mark.parametrize(
    "job,table,outputs",
    [("alarm", "audit_events", 1), ("audit", "audit_events", 1), ("landing", "landing_lines", 2), ("merge", "txn", 1)],
)
def test_streaming_jobs_from_the_command_line(spark, scratch, capsys, job, table, outputs):
    read_table(spark, table_root("sf0.001"), table).write.parquet(f"{scratch}/source")
    paths = [f"{scratch}/out{i}" for i in range(outputs)]
    main(["stream", job, "--source", f"{scratch}/source", "--output", *paths, "--checkpoint", f"{scratch}/checkpoint"])
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"stream": job, "output": paths}
    assert all(os.listdir(path) for path in paths)
