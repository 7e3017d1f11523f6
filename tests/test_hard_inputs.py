"""Inputs that are rare but valid: long quoted fields, line breaks in values, odd JSON."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F
from tidyledger.operators.enrich import estimated_broadcast_bytes


def test_the_broadcast_estimate_covers_a_measured_size(spark):
    # 2 million such rows were measured at 235 MB when sent to every task.
    users = spark.range(2_000).select(F.format_string("U%06d", "id").alias("user_id"))
    assert estimated_broadcast_bytes(users) * 1_000 >= 235_000_000
