"""An exact join of documents whose sets of word n-grams are nearly equal.

Two sets of similarity t differ in few n-grams.  Cut into more pieces by a hash, they agree
in some pieces altogether.  Sets of a size are cut alike, and how many pieces must agree
follows from the size, so that no link is ever missed:

* Small sets enumerate subsets of a fixed number of pieces.  A subset covers much of the
  set, so only sets that are truly alike share one, but there are many subsets.
* Large sets have one inverted list for each piece, and the lists are scanned.  That is far
  fewer keys, each of which brings in more sets that have to be compared.

The boundary is where the sum of both costs is least, from the sizes of all sets and the
lengths of their lists.  Sets that share a key are in one cluster, and the sets of a cluster
are compared by scanning the inverted lists of their n-grams, which counts what they have
in common exactly.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.arrow_text import lists, portions
from tidyledger.llm.shingles import constants, distinct_per_text, mix, shingle_hashes
from tidyledger.llm.work import components, joined_to_few, written

# Pieces in a subset, and pieces more than the errors need, since a piece may be empty.
CHOSEN, SPARE = 2, 1
# Largest sizes of the classes of sets that are cut alike; each is 1.4 times the one before.
GROWTH = 1.4
# Two blocks of at most about so many sets and n-grams are compared at once.
BLOCK_ROWS, BLOCK_GRAMS = 2048, 1 << 20


@dataclass(frozen=True)
class Cut:
    """How sets are cut into pieces, for links of ``percent`` / 100 and more."""

    percent: int
    small: int = 0  # classes below this one enumerate subsets

    def __post_init__(self):
        if not 75 <= self.percent <= 99:
            raise ValueError("percent must be from 75 to 99")

    def limits(self) -> np.ndarray:
        """The largest size in each class; the first holds sets that are linked to equal ones only."""
        sizes = [100 // (100 - self.percent) - 1]
        while sizes[-1] < 2**40:
            sizes.append(int(sizes[-1] * GROWTH) + 1)
        return np.array(sizes)

    def errors(self, size: int) -> int:
        """In how many n-grams two linked sets of at most ``size`` differ."""
        return 2 * size * (100 - self.percent) // (100 + self.percent)

    def keys(self, grams: np.ndarray, level: int, chosen: int) -> np.ndarray:
        """Keys of one sorted set, as a member of class ``level``."""
        errors = self.errors(int(self.limits()[level]))
        pieces = errors + chosen + SPARE
        own = ((grams >> np.uint64(32)) * np.uint64(pieces) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.diff(own, prepend=-1))
        marks = np.full(pieces, 1, np.uint64)
        marks[own[starts]] = np.add.reduceat(mix(grams), starts)
        marks = mix(marks + constants(pieces, 11) + np.uint64(level << 8 | chosen))
        # Where linked sets must agree in more pieces than are empty, the others will do.
        most = min(errors, len(grams) * (100 - self.percent) // self.percent)
        if pieces - len(starts) <= pieces - most - chosen:
            marks = marks[own[starts]]
        if chosen == 1:
            return marks
        first, second = np.array(list(itertools.combinations(range(len(marks)), 2))).reshape(-1, 2).T
        return mix(marks[first] * np.uint64(3) + marks[second])

    def all_keys(self, grams: np.ndarray) -> np.ndarray:
        """Keys in the set's own class and, where a linked set may be in the next one, in that too."""
        limits = self.limits()
        level = int(np.searchsorted(limits, len(grams)))
        levels = [level] if level else []
        if 100 * len(grams) >= self.percent * (int(limits[level]) + 1):
            levels.append(level + 1)
        found = [self.keys(grams, at, CHOSEN if at < self.small else 1) for at in levels]
        return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _sets(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, list[np.ndarray], list[bytes | None]]:
    """Sizes, sorted distinct n-grams and a 128-bit name for the set of each text; no name for an empty one."""
    hashes, counts = distinct_per_text(*shingle_hashes(batch.column("text"), width))
    ends = np.cumsum(counts)
    sets = [hashes[e - n : e] for e, n in zip(ends.tolist(), counts.tolist())]
    full = np.flatnonzero(counts)
    names = np.full(len(counts), None, object)
    if len(full):
        starts = (ends - counts)[full]
        sums = np.stack([np.add.reduceat(mix(hashes ^ s), starts) for s in constants(2, 12)], 1)
        names[full] = [n.tobytes() for n in sums]
    return counts, sets, names.tolist()


def _sized(width: int, cut: Cut):
    """Per text: the size and name of its set, its class, and one of its inverted lists."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            counts, sets, names = _sets(batch, width)
            levels = np.searchsorted(cut.limits(), counts)
            probes = [int(cut.keys(s, at, 1)[:1].view(np.int64)[0]) if at else None for s, at in zip(sets, levels.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("mark"), pa.array(counts), pa.array(names, pa.binary()), pa.array(levels.astype(np.int32)), pa.array(probes, pa.int64())],
                ["id", "mark", "size", "node", "level", "probe"],
            )

    return run


def _keyed(width: int, cut: Cut):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            _, sets, names = _sets(batch, width)
            keys = [cut.all_keys(s) for s in sets]
            flat = np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)
            short = [name and int.from_bytes(name[:8], "big", signed=True) for name in names]
            yield pa.RecordBatch.from_arrays(
                [pa.array(short, pa.int64()), lists(flat, np.array([len(k) for k in keys]))], ["name", "keys"]
            )

    return run


def _short_name(node: str):
    """The first eight bytes of a set's name as a number."""
    high, low = (F.conv(F.hex(F.substring(node, at, 4)), 16, 10).cast("long") for at in (1, 5))
    return F.shiftleft(high, 32).bitwiseOR(low)


def boundary(sized: DataFrame, cut: Cut) -> int:
    """The class from which on scanning lists costs less than enumerating subsets.

    A set costs one step for each of its subsets, or one for each entry of its lists.  How
    long lists are is measured on one list of every set.
    """
    lengths = sized.where("level > 0").groupBy("level", "probe").agg(F.count_distinct("node").alias("n"))
    by_level = lengths.groupBy("level").agg(F.sum("n").alias("sets"), F.sum(F.col("n") * F.col("n")).alias("entries"))
    limits, gain, best, at = cut.limits(), 0.0, 0.0, 1
    for row in sorted(by_level.collect()):  # one row for each class, about a hundred at most
        errors = cut.errors(int(limits[row.level]))
        pieces = errors + CHOSEN + SPARE
        gain += row.entries * (errors + 1 + SPARE) - row.sets * pieces * (pieces - 1) / 2
        if gain > best:
            best, at = gain, row.level + 1
    return at


def _links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets connected by pairs of enough similarity, without repeats.

    From one set after the other, the inverted lists of its n-grams are scanned for sets not
    reached yet.  A set that was reached leaves the lists, so sets that are all alike cost
    little more than one scan.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    _, terms = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(terms, kind="stable")
    posted, bounds = owners[order], np.searchsorted(terms[order], np.arange(terms.max() + 2))
    left, waiting, found = np.ones(len(sets), bool), len(sets), []
    kept_at = waiting
    for root in range(len(sets)):
        if not left[root]:
            continue
        left[root], queue = False, [root]
        waiting -= 1
        while queue and waiting:
            own = queue.pop()
            if 2 * waiting < kept_at:  # drop those reached from the lists
                stays = left[posted]
                bounds = np.concatenate([[0], np.cumsum(stays)])[bounds]
                posted, kept_at = posted[stays], waiting
            mine = terms[starts[own] : starts[own] + sizes[own]]
            low, many = bounds[mine], bounds[mine + 1] - bounds[mine]
            at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - low, many)
            common = np.bincount(posted[at], minlength=len(sets))
            near = np.flatnonzero(left & (100 * common >= percent * (sizes + sizes[own] - common)))
            left[near] = False
            waiting -= len(near)
            found += [(own, other) for other in near.tolist()]
            queue += near.tolist()
    return found


def _links_within(width: int, percent: int):
    def run(tile: pa.Table) -> pa.Table:
        nodes, sets = tile.column("node").to_pylist(), {}
        for batch in portions(tile.combine_chunks().to_batches(), "text"):
            _, own, names = _sets(batch, width)
            sets |= {name: s for name, s in zip(names, own) if name}
        # An id that occurs with several texts brings all of them; only the node's own counts.
        names = sorted(sets.keys() & set(nodes))
        links = _links([sets[n] for n in names], percent) if len(names) > 1 else []
        return pa.table({c: pa.array([names[link[i]] for link in links], pa.binary()) for i, c in enumerate("ab")})

    return run


def similar_sets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, percent: int = 90
) -> DataFrame:
    """Link documents whose sets of ``width``-word n-grams have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (distinct n-grams) and
    ``component_id`` (the smallest id reachable by links, its own included).  No link is lost.

    A text of fewer than ``width`` words is one n-gram.  A null, empty or blank text has
    none, is linked with nothing and keeps its own id.  Repeated rows are all returned.  A
    null id is never the smallest, and a group of null ids alone has a null ``component_id``.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.withColumn("mark", F.xxhash64("text"))
    kind, cut = texts.schema["id"].dataType.simpleString(), Cut(percent)
    schema = f"id {kind}, mark long, size long, node binary, level int, probe long"
    sized = written(texts.mapInArrow(_sized(width, cut), schema), "similar-sizes")
    cut = Cut(percent, boundary(sized, cut))
    # One document brings the set of all that have the same.
    same = sized.where("node is not null").groupBy("node")
    same = same.agg(F.min("id").alias("least"), F.min(F.struct("id", "mark")).alias("chosen"), F.first("size").alias("size"), F.count("*").alias("copies"))
    same = written(same, "similar-nodes")

    # Most keys occur once, so keys are counted alone before sets are joined to them.  Short
    # names of sets do here: two sets with one name would only be compared in vain.
    keyed = texts.select("text").mapInArrow(_keyed(width, cut), "name long, keys array<long>").where("name is not null")
    keyed = keyed.groupBy("name").agg(F.first("keys").alias("keys")).select("name", F.explode("keys").alias("key"))
    keyed = written(keyed, "similar-keys")
    again = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    shared = written(keyed.join(again.hint("merge"), "key"), "similar-shared")
    hubs = shared.groupBy("key").agg(F.min("name").alias("hub"))
    near = shared.join(hubs, "key").where("name <> hub").select(F.col("name").alias("a"), F.col("hub").alias("b"))
    clusters = components(near, "similar-clusters").withColumnRenamed("node", "name")

    # Clusters too large for a task are cut into blocks.
    nodes = written(same.withColumn("name", _short_name("node")).join(clusters, "name"), "similar-clustered")
    cuts = F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("size") / BLOCK_GRAMS)).alias("cuts")
    members = nodes.join(nodes.groupBy("component").agg(cuts), "component")
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), F.col("cuts")))
    tiles = (
        members.join(texts, (members.chosen.mark == texts.mark) & members.chosen.id.eqNullSafe(texts.id))
        .select("component", "node", "text", "block", F.explode(F.expr("sequence(0L, cuts - 1)")).alias("other"))
        .groupBy("component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
    )
    groups = components(tiles.applyInArrow(_links_within(width, percent), "a binary, b binary"), "similar-groups")

    # The smallest id of each group; a set without links is a group of all that have it.
    same = same.select("node", "least", "copies").join(groups, "node", "left")
    same = written(same.withColumn("component", F.coalesce("component", "node")), "similar-labels")
    tops = same.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("members"))
    named = joined_to_few(same, tops, ["component"], "members", same.count()).select("node", "component_id", "copies")
    return joined_to_few(sized.select("id", "size", "node"), named, ["node"], "copies", sized.count()).select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )
