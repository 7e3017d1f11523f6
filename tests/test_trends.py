"""Activity over long gaps, quartiles from stored summaries, and the fate of tied rows, on small tables built here."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.test_edges import t, txn_rows
from tidyledger.operators.fate import transaction_fate
from tidyledger.operators.outliers import iqr_fences
from tidyledger.operators.trends import active_days, active_users, days_apart
from tidyledger.schemas import TXN_SCHEMA, USERS_SCHEMA
from tidyledger.sources.batch_summaries import add_batches, quartile_history, stored_summaries

DAY = 24 * 60


def test_active_users_count_trailing_days(spark):
    rng = random.Random(4)
    seen = {(f"U{rng.randrange(12)}", rng.choice([0, 1, 6, 7, 8, 29, 30, 31, 37, rng.randrange(120)])) for _ in range(90)}
    rows = [(f"T{i}", user, 1.0, t(day * DAY)) for i, (user, day) in enumerate(sorted(seen))]
    rows += rows[:5] + [("T", "stranger", 1.0, t(200 * DAY)), ("T", None, 1.0, t(0)), ("T", "U1", 1.0, None)]
    users = spark.createDataFrame([(f"U{i}", 500, 30) for i in range(12)] * 2 + [(None, 1, 1)], USERS_SCHEMA)
    found = {tuple(r) for r in active_users(txn_rows(spark, rows), users).collect()}

    def count(day, length):
        return len({user for user, d in seen if day - length < d <= day})

    first = {user: min(d for u, d in seen if u == user) for user, _ in seen}
    expected = {
        (t(day * DAY).date(), count(day, 1), count(day, 7), count(day, 30), sum(d == day for d in first.values()))
        for _, day in seen
    }
    assert found == expected
    assert active_users(txn_rows(spark, []), users).collect() == []


def test_active_days_take_one_row_per_user_and_period(spark):
    days = [-65, -64, -1, 0, 63, 64, 200]  # since 1970
    rows = [(f"T{d}", "U1", 1.0, dt.datetime(1970, 1, 1, 12) + dt.timedelta(days=d)) for d in days * 2]
    active = active_days(txn_rows(spark, rows))
    assert sorted(r["period"] for r in active.collect()) == [-2, -1, 0, 1, 3]
    gaps = [b - a for a, b in zip(days, days[1:])]
    expected = [(dt.date(1970, 1, 1) + dt.timedelta(days=d), *gap) for d, *gap in zip(days, [None, *gaps], [*gaps, None])]
    assert sorted(map(tuple, days_apart(active).collect())) == expected


def test_quartiles_come_from_summaries_of_batches_read_once(spark, scratch):
    rng = random.Random(8)
    amounts = {b: [round(rng.lognormvariate(3, 1), 2) for _ in range(rng.choice([5, 60, 9000]))] for b in range(1, 9)}
    amounts[0], amounts[4] = [None, float("nan")], [None]
    when = dt.datetime(2026, 3, 1)
    rows = [("T", "U1", a, when, "shop", "card", "EUR", None, when, b) for b, own in amounts.items() for a in own]
    txn = spark.createDataFrame(rows, TXN_SCHEMA)
    path = f"{scratch}/summaries"
    add_batches(txn.where("batch_id < 5"), path)
    # Earlier batches are gone by now: only their summaries count.
    add_batches(txn.where("batch_id >= 5").union(txn.where("batch_id = 2")), path)
    add_batches(txn, path)
    found = {r.batch_id: r for r in quartile_history(stored_summaries(spark, path)).collect()}
    assert sorted(found) == sorted(amounts)
    so_far = []
    for b in sorted(amounts):
        so_far = sorted(so_far + [a for a in amounts[b] if a is not None and a == a])
        n = len(so_far)
        assert found[b].n_amounts == n
        for q, p in ((found[b].q1, 25), (found[b].q2, 50), (found[b].q3, 75)):
            if not n:
                assert q is None
                continue
            ranks = [i for i, a in enumerate(so_far, 1) if a == q]
            assert min(abs(r - -(-p * n // 100)) for r in ranks) <= 0.01 * n


def test_one_of_several_tied_rows_is_kept_as_intended(spark):
    rows = [("DUP_9", "U1", 5.0, None)] * 2 + [("3", "U1", 5.0, None)] * 3 + [("T1", "U2", 6.0, t(1)), ("T2", None, 6.0, t(1)), ("T3", "U1", None, t(1))]
    users = spark.createDataFrame([("U1", 500, 30), ("U1", 600, 30), (None, 500, 30)], USERS_SCHEMA)
    found = transaction_fate(txn_rows(spark, rows), users, iqr_fences(5.0, 6.0))
    counts = {tuple(r)[:5]: r.n for r in found.groupBy("transaction_id", "fate", "kept_id", "intended_fate", "intended_kept_id").agg(F.count("*").alias("n")).collect()}
    assert counts == {
        ("DUP_9", "kept", "DUP_9", "duplicate", "3"): 2,
        ("3", "duplicate", "DUP_9", "kept", "3"): 1,
        ("3", "duplicate", "DUP_9", "duplicate", "3"): 2,
        ("T1", "no_user", None, "no_user", None): 1,
        ("T2", "no_user", None, "no_user", None): 1,
        ("T3", "no_amount", None, "no_amount", None): 1,
    }
    nothing = transaction_fate(txn_rows(spark, [("T", "U1", None, t(1))]), users, iqr_fences(None, None)).collect()
    assert [(r.fate, r.intended_fate) for r in nothing] == [("no_amount", "no_amount")]
