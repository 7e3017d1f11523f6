"""Generated small tables checked against plain-Python statements of the same rules:
deduplication, ranks, counts, single survivors and exact quantiles, whatever the
partitioning."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidyledger.operators import dedup
from tidyledger.operators.quantiles import exact_quantiles
from tidyledger.schemas import TXN_SCHEMA

T0 = dt.datetime(2026, 3, 1)

ids = st.one_of(st.none(), st.sampled_from(["T1", "T2", "T10", "T9", "123", "DUP_123", "DUP_T1", "dup_T2", "A", "b"]))
users = st.one_of(st.none(), st.sampled_from(["U1", "U2", " U1", "u1"]))
amounts = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, -1.5, 2.25, 2.25, 1e6]))
times = st.one_of(st.none(), st.sampled_from([T0, T0 + dt.timedelta(microseconds=1), T0 + dt.timedelta(hours=1)]))
rows = st.lists(st.tuples(ids, users, amounts, times), min_size=0, max_size=40)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, data, partitions):
    full = [(i, u, a, ts, "m", "card", "EUR", None, T0, 1) for i, u, a, ts in data]
    return spark.createDataFrame(full, TXN_SCHEMA).repartition(partitions)


def key_of(row):
    """Business key with NULL equal to NULL and NaN equal to NaN."""
    u, a, ts = row[1], row[2], row[3]
    return (u, "nan" if isinstance(a, float) and math.isnan(a) else a, ts)


def greatest(group):
    present = [r[0] for r in group if r[0] is not None]
    return max(present) if present else None


def as_tuples(df):
    out = []
    for r in df.collect():
        t = tuple(r)
        out.append(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in t))
    return sorted(out, key=repr)


def expected_rows(rows_list):
    return sorted(
        (tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in (i, u, a, ts, "m", "card", "EUR", None, T0, 1)) for i, u, a, ts in rows_list),
        key=repr,
    )


@SETTINGS
@given(data=rows, partitions=st.integers(1, 5), spread_above=st.sampled_from([0, 10_000]))
def test_deduplicate_keeps_the_greatest_ids(spark, data, partitions, spread_above):
    groups = {}
    for r in data:
        groups.setdefault(key_of(r), []).append(r)
    kept = [r for g in groups.values() for r in g if r[0] == greatest(g)]
    df = frame(spark, data, partitions)
    assert as_tuples(dedup.deduplicate(df, spread_above=spread_above)) == expected_rows(kept)
    counts = dedup.removal_counts(df).first()
    assert (counts["rows_kept"], counts["rows_removed"]) == (len(kept), len(data) - len(kept))


@SETTINGS
@given(data=rows, partitions=st.integers(1, 5), spread_above=st.sampled_from([0, 10_000]))
def test_ranks_and_single_survivors(spark, data, partitions, spread_above):
    groups = {}
    for r in data:
        groups.setdefault(key_of(r), []).append(r)
    df = frame(spark, data, partitions)
    ranks = dedup.duplicate_rank(df, partitions=3, spread_above=spread_above).collect()
    ranked = sorted((r["transaction_id"] or "", r["dupe_rank"]) for r in ranks)
    expected = []
    for g in groups.values():
        for r in g:
            greater = sum(1 for o in g if o[0] is not None and (r[0] is None or o[0] > r[0]))
            expected.append((r[0] or "", 1 + greater))
    assert ranked == sorted(expected)
    single = dedup.deduplicate_single(df).collect()
    assert len(single) == len(groups)
    for r in single:
        g = groups[key_of((r["transaction_id"], r["user_id"], r["amount"], r["ts"]))]
        unmarked = [o for o in g if o[0] is None or not o[0].startswith("DUP_")]
        pool = unmarked or g
        assert r["transaction_id"] == greatest(pool) or (greatest(pool) is None and r["transaction_id"] is None)


@SETTINGS
@given(
    values=st.lists(st.one_of(st.none(), st.just(float("nan")), st.integers(-50, 50).map(float)), max_size=60),
    partitions=st.integers(1, 4),
)
def test_exact_quantiles_are_the_ranked_values(spark, values, partitions):
    df = spark.createDataFrame([(v,) for v in values], "amount double").repartition(partitions)
    probs = (0.0, 0.25, 0.5, 0.75, 1.0)
    q = exact_quantiles(df, "amount", probs, accuracy=20, max_candidates=5)
    valid = sorted(v for v in values if v is not None and not math.isnan(v))
    if not valid:
        assert q.values == (None,) * len(probs) and q.n == 0
    else:
        assert q.values == tuple(valid[max(1, math.ceil(p * len(valid))) - 1] for p in probs)
