"""The set-similarity join against comparing all pairs, on made-up texts."""

import random

import numpy as np
import pytest

from tidyledger.llm.similar_sets import Cut, _links, similar_sets


def plain_groups(rows, width, percent):
    """Smallest id of each group, from all pairs."""
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = [{i} for i in range(len(rows))]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] is not group[j]:
                group[i] |= group[j]
                for k in group[i]:
                    group[k] = group[i]
    return sorted((rows[i][0], len(sets[i]), min(rows[k][0] for k in group[i])) for i in range(len(rows)))


@pytest.mark.parametrize("percent", [75, 90])
def test_equals_all_pairs(spark, percent):
    rng = random.Random(percent)
    texts = [None, "", " \t", "one", "One", "one two"]
    for _ in range(40):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([5, 11, 14, 25, 60, 150]))]
        for _ in range(6):  # copies with a few edits, around the threshold
            copy = list(words)
            for _ in range(rng.randrange(1 + len(words) // 20)):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy[: len(copy) - rng.randrange(3)]))
    texts += ["license text that very many have " * 3] * 50
    rows = list(enumerate(texts))
    got = similar_sets(spark.createDataFrame(rows, "doc_id long, text string"), percent=percent)
    assert sorted(map(tuple, got.collect())) == plain_groups(rows, 3, percent)


def test_linked_sets_share_a_key():
    """Whatever the size and wherever the boundary is, sets at the threshold have a key in common."""
    rng = np.random.default_rng(1)
    for small in (0, 5, 99):
        cut = Cut(90, small)
        for size in [*range(9, 80), 200, 1000]:
            base = np.unique(rng.integers(0, 2**64, size, np.uint64))
            gone = len(base) - -(-90 * len(base) // 100)
            less = np.delete(base, rng.choice(len(base), gone, replace=False))
            assert np.intersect1d(cut.all_keys(base), cut.all_keys(less)).size, (small, size)


def test_links_connect_without_repeats():
    base = np.arange(100, dtype=np.uint64)
    sets = [base, base[1:], base[2:], base[:50], np.concatenate([base[5:], base[:5] + np.uint64(1000)])]
    assert len(_links(sets, 90)) == 3


def test_odd_rows_and_columns(spark):
    rows = [(1, "a b c d", "x"), (1, "a b c d", "x"), (None, "a b c d", "y"), (None, None, "z"), (3, "A b c  d", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string")
    got = sorted(map(tuple, similar_sets(docs).collect()), key=str)
    assert got == sorted([(1, 2, 1), (1, 2, 1), (None, 2, 1), (None, 0, None), (3, 2, 1)], key=str)
    assert similar_sets(docs.limit(0)).collect() == []


def test_rows_without_id_link_others(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words), " ".join([*words[:97], "x"]), " ".join([*words[:92], "x"])]
    docs = spark.createDataFrame(list(zip([7, None, 5], texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in similar_sets(docs).collect()} == {7: 5, None: 5, 5: 5}
