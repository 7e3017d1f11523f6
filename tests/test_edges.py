"""Hand-built tables for the rules that the generated tables exercise rarely or never:
the negated-gap filter, discrete quartiles, NaN and NULL amounts, ties in the
deduplication, marker spellings and the alarm boundary."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from tidyledger.operators import dedup, validation
from tidyledger.operators.outliers import iqr_fences, outlier_filter_as_coded, outlier_filter_drop
from tidyledger.operators.quantiles import exact_quantiles
from tidyledger.plans.preprocess import VARIANTS, preprocess, preprocess_variant
from tidyledger.schemas import AUDIT_SCHEMA, TXN_SCHEMA, USERS_SCHEMA

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def t(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def txn_rows(spark, rows):
    """Rows of (transaction_id, user_id, amount, ts) with the other columns filled in."""
    full = [(i, u, a, ts, "shop", "card", "EUR", None, T0, 1) for i, u, a, ts in rows]
    return spark.createDataFrame(full, TXN_SCHEMA)


def amounts_frame(spark, values):
    return txn_rows(spark, [(f"T{i}", "U1", v, t(i)) for i, v in enumerate(values)])


# The small worked example: 8 amounts with quartiles 20, 30 and 40.
HAND_TXN = [
    ("T1", "U1", 10.0, t(1)),
    ("T2", "U1", 20.0, t(2)),
    ("DUP_T2", "U1", 20.0, t(2)),
    ("T3", "U2", 30.0, t(3)),
    ("T4", "U2", 40.0, t(4)),
    ("T4", "U2", 40.0, t(4)),
    ("T5", "U999", 50.0, t(5)),
    ("T6", "U3", 1000.0, t(6)),
    ("T7", "U3", None, t(7)),
]
HAND_USERS = [("U1", 700, 30), ("U2", 550, 45), ("U3", 820, 60), ("U4", 400, 25)]


@pytest.fixture
def hand(spark):
    return txn_rows(spark, HAND_TXN), spark.createDataFrame(HAND_USERS, USERS_SCHEMA)


def test_hand_example_as_coded(spark, hand):
    txn, users = hand
    pre = preprocess(txn, users)
    assert pre.quartiles.values == (20.0, 30.0, 40.0)
    assert pre.moments.mean == pytest.approx(151.25)
    assert pre.moments.stddev == pytest.approx(343.196633, abs=1e-6)
    clean = {(r["transaction_id"], r["category"], round(r["amount_normalized"], 6)) for r in dedup.deduplicate(pre.frame).collect()}
    assert clean == {
        ("T1", "Low", -0.411572),
        ("T2", "Low", -0.382434),
        ("T3", "Medium", -0.353296),
        ("T4", "High", -0.324158),
        ("T6", "High", 2.473072),
    }
    assert dedup.deduplicate(pre.frame).count() == 6
    assert dedup.removal_counts(pre.frame).first().asDict() == {"rows_kept": 6, "rows_removed": 1}


def test_hand_example_intended(spark, hand):
    txn, users = hand
    pre = preprocess(txn, users, outliers="drop")
    assert pre.moments.mean == pytest.approx(30.0)
    assert pre.moments.stddev == pytest.approx(14.142136, abs=1e-6)
    assert dedup.deduplicate(pre.frame).count() == 5
    single = dedup.deduplicate_single(pre.frame).collect()
    assert sorted(r["transaction_id"] for r in single) == ["T1", "T2", "T3", "T4"]


@pytest.mark.parametrize("variant", sorted(VARIANTS))
def test_variants_give_the_same_rows(spark, hand, variant):
    txn, users = hand
    base = sorted(map(tuple, preprocess(txn, users).frame.collect()))
    with preprocess_variant(txn, users, variant) as pre:
        assert sorted(map(tuple, pre.frame.collect())) == base


@pytest.mark.parametrize(
    "values,quartiles,as_coded,dropped",
    [
        ([5, 5, 5, 5, 9], (5, 5, 5), [9], [5, 5, 5, 5]),
        ([-100, 10, 20, 30, 60], (10, 20, 30), [-100, 10, 20, 30, 60], [10, 20, 30, 60]),
        ([1, 2, 3, 4], (1, 2, 3), [1, 2, 3, 4], [1, 2, 3, 4]),
        ([1, 2, 3, float("nan"), float("nan"), None], (1, 2, 3), [1, 2, 3], [1, 2, 3]),
        ([None, None], (None, None, None), [], []),
        ([], (None, None, None), [], []),
    ],
)
def test_quartiles_and_filters(spark, values, quartiles, as_coded, dropped):
    df = amounts_frame(spark, [None if v is None else float(v) for v in values])
    q = exact_quantiles(df, "amount")
    assert q.values == tuple(None if v is None else float(v) for v in quartiles)
    fences = iqr_fences(q[0], q[2])
    assert sorted(r["amount"] for r in outlier_filter_as_coded(df, fences).collect()) == as_coded
    assert sorted(r["amount"] for r in outlier_filter_drop(df, fences).collect()) == dropped


@pytest.mark.parametrize("seed,max_candidates", [(1, 40), (2, 40), (3, 40), (4, 1000), (5, 3000)])
def test_exact_quantiles_bracketed_path_matches_sorting(spark, seed, max_candidates):
    rng = random.Random(seed)
    # Many repeats and a heavy value, so brackets hold ties and must be narrowed.
    values = [round(rng.lognormvariate(3, 1), 2) for _ in range(3000)] + [7.5] * 1000 + [float("nan")] * 5
    df = spark.createDataFrame([(v,) for v in values], "amount double").repartition(7)
    probs = (0.01, 0.25, 0.5, 0.75, 0.999)
    q = exact_quantiles(df, "amount", probs, accuracy=50, max_candidates=max_candidates)
    valid = sorted(v for v in values if not math.isnan(v))
    expected = tuple(valid[max(1, math.ceil(p * len(valid))) - 1] for p in probs)
    assert q.values == expected
    assert q.n == len(valid)


def test_deduplicate_rules(spark):
    rows = [
        ("123", "U1", 1.0, t(1)),
        ("DUP_123", "U1", 1.0, t(1)),
        ("T9", "U2", 2.0, t(2)),
        ("T10", "U2", 2.0, t(2)),
        ("A", None, None, None),
        ("B", None, None, None),
        ("N1", "U3", float("nan"), t(3)),
        ("N2", "U3", float("nan"), t(3)),
        (None, "U4", 4.0, t(4)),
        ("X", "U4", 4.0, t(4)),
        ("S", "U5", 5.0, t(5)),
        ("S", "U5", 5.0, t(5)),
        ("u5", " U5", 5.0, t(5)),
    ]
    df = txn_rows(spark, rows)
    kept = sorted(r["transaction_id"] or "" for r in dedup.deduplicate(df).collect())
    assert kept == ["B", "DUP_123", "N2", "S", "S", "T9", "X", "u5"]
    assert sorted(r["transaction_id"] or "" for r in dedup.deduplicate(dedup.deduplicate(df)).collect()) == kept
    single = sorted(r["transaction_id"] or "" for r in dedup.deduplicate_single(df).collect())
    assert single == ["123", "B", "N2", "S", "T9", "X", "u5"]
    ranks = {(r["transaction_id"], r["dupe_rank"]) for r in dedup.duplicate_rank(df).collect()}
    assert {("T9", 1), ("T10", 2), ("X", 1), (None, 2), ("S", 1)} <= ranks
    counts = dedup.removal_counts(df).first()
    assert (counts["rows_kept"], counts["rows_removed"]) == (8, 5)
    rec = validation.dedup_reconciliation(df).first()
    assert (rec["marked"], rec["removed"], rec["marked_equals_removed"]) == (1, 5, False)
    groups = {(r["user_id"], r["n_rows"]) for r in validation.duplicate_groups(df).collect()}
    assert ("U2", 2) in groups and (None, 2) in groups
    anomalies = {r["survivor_id"]: r for r in validation.dedup_survivor_anomalies(df).collect()}
    assert anomalies["DUP_123"]["survivor_marked"] and anomalies["S"]["n_survivors"] == 2


def test_markers(spark):
    df = txn_rows(spark, [(i, "U1", 1.0, t(n)) for n, i in enumerate(["DUP_T5", "DUP-T5", "T5_DUP", "dup_T5", "XDUP1", None])])
    substring = sorted(r["transaction_id"] for r in validation.marked_duplicates(df, mode="substring").collect())
    assert substring == ["DUP-T5", "DUP_T5", "T5_DUP", "XDUP1"]
    assert [r["transaction_id"] for r in validation.marked_duplicates(df, mode="prefix").collect()] == ["DUP_T5"]
    assert validation.unmarked_records(df).count() == 5


def test_duplicate_origin_match_without_original(spark):
    df = txn_rows(spark, [("DUP_T1", "U1", 1.0, t(1)), ("T1", "U1", 1.0, t(1)), ("DUP_T2", "U1", 2.0, t(2))])
    got = {r["transaction_id"]: (r["n_originals"], r["original_id"]) for r in validation.duplicate_origin_match(df).collect()}
    assert got == {"DUP_T1": (1, "T1"), "DUP_T2": (0, None)}


def events(spark, rows):
    full = [(g, "Dupe_test", ts, m, ts) for g, ts, m in rows]
    return spark.createDataFrame(full, AUDIT_SCHEMA)


def test_unmatched_and_repeated_users(spark):
    from tidyledger.operators.enrich import enrich_with_users, repeated_users, unmatched_transactions

    txn = txn_rows(spark, [("T1", "U1", 1.0, t(1)), ("T2", " U1", 1.0, t(2)), ("T3", None, 1.0, t(3)), ("T4", "U2", 1.0, t(4))])
    users = spark.createDataFrame([("U1", 700, 30), ("U1", 700, 30), ("U2", 500, None), ("U2", 510, None)], USERS_SCHEMA)
    reasons = {r["transaction_id"]: r["reason"] for r in unmatched_transactions(txn, users).collect()}
    assert reasons == {"T2": "unknown_user", "T3": "null_user"}
    assert enrich_with_users(txn, users).count() == 4
    assert enrich_with_users(txn, users, strategy="broadcast").count() == 4
    rep = {r["user_id"]: (r["n_rows"], r["n_versions"]) for r in repeated_users(users).collect()}
    assert rep == {"U1": (2, 1), "U2": (2, 2)}


def test_empty_input_keeps_schema(spark):
    txn = spark.createDataFrame([], TXN_SCHEMA)
    users = spark.createDataFrame([], USERS_SCHEMA)
    pre = preprocess(txn, users)
    assert pre.frame.count() == 0
    assert pre.frame.columns[-4:] == ["category", "amount_normalized", "credit_score", "age"]
    assert dedup.removal_counts(txn).first().asDict() == {"rows_kept": 0, "rows_removed": 0}
    assert txn.select(F.lit(1)).count() == 0


@pytest.mark.parametrize("intended", [False, True])
def test_clean_rows_and_counts_with_a_repeated_user(spark, intended):
    from tidyledger.plans.cleaning import clean_frame, stage_counts

    txn = txn_rows(spark, HAND_TXN)
    users = spark.createDataFrame(HAND_USERS + [("U2", 560, 46), ("U2", 550, 45)], USERS_SCHEMA)
    pre = preprocess(txn, users, outliers="drop" if intended else "as_coded")
    clean = clean_frame(pre, intended)
    counts = stage_counts(pre, intended).first()
    joined = pre.frame.count()
    assert counts["rows_joined"] == joined
    assert counts["rows_clean"] == clean.count()
    assert counts["rows_removed"] == joined - clean.count()
    if intended:
        keys = clean.groupBy("user_id", "amount", "ts").count()
        assert keys.where("count > 1").count() == 0
        assert keys.count() == dedup.deduplicate_single(pre.frame).count()
    else:
        # Deduplicating before the join gives the rows of deduplicating after it.
        assert sorted(map(tuple, clean.collect())) == sorted(map(tuple, dedup.deduplicate(pre.frame).collect()))


@pytest.mark.parametrize("spread_above", [10_000, 100])
def test_duplicate_rank_of_a_key_spread_over_partitions(spark, spread_above):
    rng = random.Random(7)
    # One key holds most rows with many ids, repeated ids and a NULL id; a NULL key and
    # small keys fill the rest.
    rows = [(f"H{rng.randint(0, 400)}", "U1", 5.0, t(1)) for _ in range(1500)]
    rows += [(None, "U1", 5.0, t(1))] * 3
    rows += [(f"N{rng.randint(0, 50)}", None, None, None) for _ in range(300)]
    rows += [(f"S{i % 7}", f"U{i % 13}", float(i % 5), t(i % 3)) for i in range(200)]
    df = txn_rows(spark, rows)
    ranked = dedup.duplicate_rank(df, partitions=6, spread_above=spread_above)
    got = sorted((r["transaction_id"] or "", r["user_id"] or "", r["dupe_rank"]) for r in ranked.collect())
    expected = []
    for tid, user, amount, ts in rows:
        group = [r for r in rows if (r[1], r[2], r[3]) == (user, amount, ts)]
        greater = sum(1 for g in group if g[0] is not None and (tid is None or g[0] > tid))
        expected.append((tid or "", user or "", 1 + greater))
    assert got == sorted(expected)


@pytest.mark.parametrize("spread_above", [10_000, 5])
def test_equal_amounts_are_one_key(spark, spread_above):
    # 0.0 equals -0.0 and NaN equals NaN, whether or not the key is spread over tasks.
    rows = [(f"Z{i}", "U1", -0.0 if i % 2 else 0.0, t(1)) for i in range(8)]
    rows += [(f"N{i}", "U1", float("nan"), t(1)) for i in range(8)]
    df = txn_rows(spark, rows)
    assert {r["transaction_id"] for r in dedup.deduplicate(df, spread_above=spread_above).collect()} == {"Z7", "N7"}
    ranked = dedup.duplicate_rank(df, partitions=2, spread_above=spread_above)
    assert {r["transaction_id"]: r["dupe_rank"] for r in ranked.collect()} == {f"{c}{i}": 8 - i for c in "ZN" for i in range(8)}
