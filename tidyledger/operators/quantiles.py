"""Exact and approximate quantiles of a numeric column.

``exact_quantiles`` returns, for each probability ``p``, the value at 1-based rank
``ceil(p * n)`` of the ``n`` non-NULL, non-NaN values sorted ascending (repeats
counted): a discrete quantile, always a value present in the data.

A single-task sort or a zero-error summary does not scale to billions of rows, so
the exact value is found by distributed selection:

1. One aggregate returns ``n`` and, per quantile, an approximate bracket from
   ``percentile_approx`` at ``p +- 2/accuracy``.  The sketch is merged map-side.
   Usually one more pass finishes: the values inside the brackets are grouped
   and counted together with the values below each bracket, and each quantile is
   found by walking its bracket's candidates.  Only when a bracket misses its
   rank or holds too many distinct values do steps 2 and 3 follow.
2. One aggregate counts, per quantile, the values below the bracket and inside it,
   and estimates the number of distinct values inside it.  A bracket that misses
   its rank (the sketch guarantee failed) is widened to the whole range; a bracket
   holding more than ``max_candidates`` distinct values is narrowed again with
   ``percentile_approx`` restricted to it, and step 2 repeats.  A value repeated
   millions of times is one candidate, so heavy ties never force narrowing.
3. The distinct values inside the brackets are grouped and counted by Spark and
   only those (at most ``max_candidates`` per quantile) reach the driver, which
   walks the running count from the count below the bracket up to the rank.
   If the brackets cannot be narrowed that far, an error is raised rather than
   gathering an unbounded set on the driver.

Each pass reads only the one column.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000
DEFAULT_MAX_CANDIDATES = 200_000


@dataclass(frozen=True)
class Quantiles:
    probabilities: tuple
    values: tuple  # one float (or None when n == 0) per probability
    n: int
    extras: dict = field(default_factory=dict)  # results of ``extra_aggregates``

    def __getitem__(self, i: int):
        return self.values[i]


def valid_values(df: DataFrame, column: str) -> DataFrame:
    """The non-NULL, non-NaN values of ``column`` as a one-column frame ``x``."""
    x = F.col(column)
    return df.select(x.cast("double").alias("x")).where(x.isNotNull() & ~F.isnan(x))


def rank_of(p: float, n: int) -> int:
    """1-based rank ``ceil(p * n)`` computed exactly (at least 1)."""
    return max(1, math.ceil(Fraction(str(p)) * n))


def _bracket(p: float, width: float) -> tuple[float, float]:
    return max(0.0, p - width), min(1.0, p + width)


def _inside(x, lo, hi):
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (x >= F.lit(lo))
    if hi is not None:
        cond = cond & (x <= F.lit(hi))
    return cond


def _select_in_brackets(values: DataFrame, brackets, ranks, max_candidates: int):
    """Try to finish in one pass: group the values inside the brackets, count the
    values below each bracket, and walk each bracket's candidates to its rank.

    Returns None (and the caller narrows the brackets) when a bracket misses its
    rank or the brackets hold more than ``max_candidates`` distinct values each.
    The grouped cells are fetched with a limit one above that bound only to detect
    the second case without moving an unbounded result to the driver: when the
    limit is reached the fetched cells are discarded and nothing is computed from
    a partial set.
    """
    x = F.col("x")
    in_any = F.lit(False)
    for lo, hi in brackets:
        in_any = in_any | _inside(x, lo, hi)
    cap = max_candidates * len(brackets)
    cells = (
        values.groupBy(F.when(in_any, x).alias("v"))
        .agg(
            F.count(F.lit(1)).alias("c"),
            *[F.count_if(x < F.lit(lo)).alias(f"b{i}") for i, (lo, _) in enumerate(brackets)],
        )
        .limit(cap + 2)
        .collect()
    )
    if len(cells) > cap + 1:
        return None
    below = [sum(int(r[f"b{i}"]) for r in cells) for i in range(len(brackets))]
    candidates = sorted((r["v"], int(r["c"])) for r in cells if r["v"] is not None)
    result = []
    for i, (lo, hi) in enumerate(brackets):
        if below[i] >= ranks[i]:
            return None
        running = below[i]
        found = None
        for v, c in candidates:
            if v < lo or v > hi:
                continue
            running += c
            if running >= ranks[i]:
                found = float(v)
                break
        if found is None:
            return None
        result.append(found)
    return tuple(result)


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities=(0.25, 0.5, 0.75),
    *,
    accuracy: int = DEFAULT_ACCURACY,
    max_candidates: int = DEFAULT_MAX_CANDIDATES,
    max_rounds: int = 16,
    extra_aggregates: dict | None = None,
) -> Quantiles:
    """Exact discrete quantiles of ``column``; see the module docstring.

    ``extra_aggregates`` maps names to aggregate expressions over the valid values
    (column ``x``); they are computed in the first pass and returned in ``extras``,
    so a caller needing other statistics of the same values saves a pass.
    """
    extra_aggregates = extra_aggregates or {}
    probabilities = tuple(float(p) for p in probabilities)
    values = valid_values(df, column)
    x = F.col("x")
    width = 2.0 / accuracy

    edges = []
    for p in probabilities:
        edges.extend(_bracket(p, width))
    first = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(x, edges, accuracy).alias("edges"),
        *[agg.alias(f"extra_{name}") for name, agg in extra_aggregates.items()],
    ).first()
    n = int(first["n"])
    extras = {name: first[f"extra_{name}"] for name in extra_aggregates}
    if n == 0:
        return Quantiles(probabilities, tuple(None for _ in probabilities), 0, extras)

    ranks = [rank_of(p, n) for p in probabilities]
    if n <= max_candidates:
        brackets = [(None, None) for _ in probabilities]
    else:
        approx = first["edges"]
        brackets = [(approx[2 * i], approx[2 * i + 1]) for i in range(len(probabilities))]

    def inside(lo, hi):
        return _inside(x, lo, hi)

    if n > max_candidates:
        direct = _select_in_brackets(values, brackets, ranks, max_candidates)
        if direct is not None:
            return Quantiles(probabilities, direct, n, extras)

    below = [0] * len(probabilities)
    for rounds_left in range(max_rounds, -1, -1):
        aggs = []
        for i, (lo, hi) in enumerate(brackets):
            below_expr = F.count_if(x < F.lit(lo)) if lo is not None else F.lit(0).cast("bigint")
            aggs.append(below_expr.alias(f"b{i}"))
            aggs.append(F.count_if(inside(lo, hi)).alias(f"i{i}"))
            aggs.append(F.approx_count_distinct(F.when(inside(lo, hi), x), 0.02).alias(f"d{i}"))
        counts = values.agg(*aggs).first() if any(b != (None, None) for b in brackets) else None
        narrow = []
        for i, (lo, hi) in enumerate(brackets):
            if lo is None and hi is None:
                below[i], count_in, distinct_in = 0, n, n
            else:
                below[i], count_in = int(counts[f"b{i}"]), int(counts[f"i{i}"])
                distinct_in = int(counts[f"d{i}"])
                if not (below[i] < ranks[i] <= below[i] + count_in):
                    brackets[i] = (None, None)
                    below[i], count_in, distinct_in = 0, n, n
            if distinct_in > max_candidates:
                narrow.append((i, count_in))
        if not narrow:
            break
        if rounds_left == 0:
            raise RuntimeError(
                f"exact quantiles: brackets still hold more than {max_candidates} distinct values "
                f"after {max_rounds} rounds; raise max_candidates or accuracy"
            )
        # Narrow the oversized brackets with a sketch over the rows inside them.
        aggs = []
        for i, count_in in narrow:
            lo, hi = brackets[i]
            local_p = (ranks[i] - below[i]) / count_in
            aggs.append(
                F.percentile_approx(
                    F.when(inside(lo, hi), x), list(_bracket(local_p, width)), accuracy
                ).alias(f"e{i}")
            )
        refined = values.agg(*aggs).first()
        for i, _ in narrow:
            lo_new, hi_new = refined[f"e{i}"]
            brackets[i] = (lo_new, hi_new)

    cond = F.lit(False)
    for lo, hi in brackets:
        cond = cond | inside(lo, hi)
    candidates = values.where(cond).groupBy("x").agg(F.count(F.lit(1)).alias("c")).collect()
    candidates.sort(key=lambda r: r["x"])

    result = []
    for i, (lo, hi) in enumerate(brackets):
        running = below[i]
        found = None
        for row in candidates:
            v = row["x"]
            if (lo is not None and v < lo) or (hi is not None and v > hi):
                continue
            running += row["c"]
            if running >= ranks[i]:
                found = float(v)
                break
        result.append(found)
    return Quantiles(probabilities, tuple(result), n, extras)


def approx_quantiles(
    df: DataFrame, column: str, probabilities=(0.25, 0.5, 0.75), *, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """One-row frame of ``percentile_approx`` values, one column ``q<i>`` per probability.

    The rank error is at most ``n / accuracy``; every value is present in the data.
    """
    values = valid_values(df, column)
    arr = F.percentile_approx(F.col("x"), [float(p) for p in probabilities], accuracy)
    return values.agg(arr.alias("_q")).select(
        *[F.col("_q")[i].alias(f"q{i + 1}") for i in range(len(probabilities))]
    )
