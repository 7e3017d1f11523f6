"""Reports whose result is not one fixed table: the approximate quartiles must sit
within their rank tolerance, and the single survivor of each key must carry the id
that the preference rule picks, whichever of its tied rows is returned."""

from __future__ import annotations

import bisect
import math
import os

import pytest

from tests.conftest import assert_matches_sql, table_root
from tidyledger.plans import amounts, duplicates


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_approx_quartiles_within_rank_tolerance(spark, table_set):
    root = table_root(table_set)
    got = amounts.approx_quartiles(spark, root).first()
    values = sorted(
        r[0]
        for r in spark.read.parquet(os.path.join(root, "txn.parquet")).select("amount").collect()
        if r[0] is not None and not math.isnan(r[0])
    )
    n = len(values)
    for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
        v = got[name]
        first = bisect.bisect_left(values, v) + 1
        last = bisect.bisect_right(values, v)
        assert first <= last, f"{name}={v} is not an amount of the table"
        target = max(1, math.ceil(p * n))
        nearest = min(max(target, first), last)
        assert abs(nearest - target) <= 0.001 * n


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_single_survivor_ids(spark, table_set):
    root = table_root(table_set)
    df = duplicates.deduplicate_single(spark, root)
    assert_matches_sql(df.select("user_id", "amount", "ts", "transaction_id"), root, duplicates.DEDUPLICATE_SINGLE_KEYS_SQL)
