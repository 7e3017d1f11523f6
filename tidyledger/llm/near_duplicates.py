"""Near-duplicate documents by SetSketch registers.

Two documents are linked when the Jaccard similarity of their sets of word shingles
reaches a threshold.  The job runs in five steps:

1. One pass turns each document into registers: per register, the minimum of a hash
   over the set, stored as its truncated logarithm.  Registers of a union are the
   minima of registers, and two sets agree in a register about as often as they are
   similar.
2. Documents with the same set become one node, however many copies there are.
3. Nodes that agree in a whole band of registers share a bucket.  Each bucket links its
   members to its smallest one, and the components of these links are the candidate
   clusters: no pair that shares any bucket is ever split, whatever the bucket's size.
4. Within a cluster, a pair's similarity is estimated by joint likelihood from its
   registers and set sizes.  Pairs that may reach the threshold are verified on the full
   sets, unless they are already connected.  Large clusters are cut into tiles of two
   blocks each, which many tasks share.
5. The components of the verified links are the groups.

With 42 bands of 6 registers, a pair at similarity 0.8 shares no bucket with
probability 3e-6, and fewer the more similar it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.arrow_text import lists, portions
from tidyledger.llm.shingles import constants, distinct_per_text, mix, shingle_hashes
from tidyledger.llm.work import components, written

BAND, BANDS = 6, 42
REGISTERS = BAND * BANDS
BASE = 1.001
# A tile compares two blocks of at most about so many documents and shingles.
BLOCK_ROWS, BLOCK_SHINGLES = 512, 1 << 20
# How much less likely than the best similarity the threshold may be before a pair is
# dropped unverified; 12.5 is five standard deviations.
DOUBT = 12.5


def registers(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """SetSketch registers of non-empty sets that lie end to end: one row of 16-bit values per set."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    factors = (constants(REGISTERS, 3) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    shifts = (constants(REGISTERS, 4) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum(counts) - counts
    least = np.empty((REGISTERS, len(counts)), np.uint32)
    for i in range(REGISTERS):
        least[i] = np.minimum.reduceat(short * factors[i] + shifts[i], starts)
    exponential = -np.log1p(-(least.T + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 2**16 - 1).astype(np.uint16)


def _set_names(hashes: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """A 128-bit name for each non-empty set; equal sets have equal names."""
    starts = np.cumsum(counts) - counts
    return [n.tobytes() for n in np.stack([np.add.reduceat(mix(hashes ^ s), starts) for s in constants(2, 7)], 1)]


def _signatures(width: int):
    """Per document: the number of shingles, a 128-bit name of the set, and a key per band."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            hashes, counts = distinct_per_text(*shingle_hashes(batch.column("text"), width))
            full = counts > 0
            bands = np.zeros((0, BANDS), np.int64)
            nodes = np.full(len(counts), None, object)
            if full.any():
                values = registers(hashes, counts[full]).astype(np.uint64).reshape(-1, BANDS, BAND)
                keys = mix(values @ (constants(BAND, 5) | np.uint64(1)) + constants(BANDS, 6))
                bands = keys.view(np.int64)
                nodes[full] = _set_names(hashes, counts[full])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(counts),
                    pa.array(nodes.tolist(), pa.binary()),
                    lists(bands.reshape(-1), full * BANDS),
                ],
                ["id", "n_shingles", "node", "bands"],
            )

    return run


def may_reach(own: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Whether each pair may reach the threshold, by the joint likelihood of its registers.

    With set sizes in proportion u to v, a register of the first set is larger, smaller
    or equal with probabilities u - J v, v - J u and J.
    """
    larger, smaller = (others < own).sum(1), (others > own).sum(1)
    equal = REGISTERS - larger - smaller
    u = size / (size + sizes)
    v = 1 - u
    best = np.full(len(sizes), -np.inf)
    reached = best.copy()
    for similarity in np.unique([*np.linspace(0.02, 0.999, 50), threshold]):
        likelihood = (
            larger * np.log(np.maximum(u - similarity * v, 1e-3))
            + smaller * np.log(np.maximum(v - similarity * u, 1e-3))
            + equal * np.log(similarity)
        )
        best = np.maximum(best, likelihood)
        if similarity >= threshold:
            reached = np.maximum(reached, likelihood)
    return reached >= best - DOUBT


def _links_within(width: int, percent: int):
    """Verified links of one tile, as edges of a forest over its nodes."""

    def run(tile: pa.Table) -> pa.Table:
        cut = portions(tile.to_batches(), "text")
        parts = [distinct_per_text(*shingle_hashes(batch.column("text"), width)) for batch in cut]
        hashes, counts = map(np.concatenate, zip(*parts))
        named = np.full(len(counts), None, object)
        if len(hashes):
            named[counts > 0] = _set_names(hashes, counts[counts > 0])
        # An id that occurs with several texts brings all of them; only the node's own counts.
        own = named == np.array([*tile.column("node").to_pylist(), None], object)[:-1]
        hashes, counts, nodes = hashes[np.repeat(own, counts)], counts[own], named[own].tolist()
        ends = np.cumsum(counts)
        sets = [hashes[e - n : e] for e, n in zip(ends.tolist(), counts.tolist())]
        sketches = registers(hashes, counts) if nodes else np.zeros((0, REGISTERS), np.uint16)
        parent = np.arange(len(nodes))
        edges = []
        # Nodes closest to the others come first: they connect most of a cluster at once.
        typical = np.median(sketches, axis=0).astype(np.uint16) if nodes else 0
        order = np.argsort(-(sketches == typical).sum(1), kind="stable")
        for at, i in enumerate(order[:-1].tolist()):
            later = order[at + 1 :]
            later = later[parent[later] != parent[i]]
            small, large = np.minimum(counts[later], counts[i]), np.maximum(counts[later], counts[i])
            later = later[100 * small >= percent * large]
            if not len(later):
                continue
            for j in later[may_reach(sketches[i], sketches[later], counts[i], counts[later], percent / 100)].tolist():
                if parent[i] == parent[j]:
                    continue
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    parent[parent == parent[j]] = parent[i]
                    edges.append((nodes[i], nodes[j]))
        return pa.table(
            {"a": pa.array([e[0] for e in edges], pa.binary()), "b": pa.array([e[1] for e in edges], pa.binary())}
        )

    return run


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (distinct shingles of
    ``width`` words), ``component_id`` (the smallest id reachable over links, its own
    included) and ``kept`` (whether the row has that id).

    A text of fewer than ``width`` words counts as one shingle.  A null, empty or blank
    text has no shingles, links with nothing and is its own group.  Repeated rows are
    returned as often as they occur, all with the same group.  A null id is never the
    smallest; a group of null ids alone has a null ``component_id`` and is kept.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    signed = written(
        texts.mapInArrow(_signatures(width), f"id {kind}, n_shingles long, node binary, bands array<long>"),
        "near-duplicate-signatures",
    )

    banded = signed.where("node is not null").groupBy("node").agg(F.first("bands").alias("bands"))
    banded = banded.select("node", F.explode("bands").alias("key"))
    hubs = banded.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    near = banded.join(hubs, "key").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    clusters = components(near, "near-duplicate-clusters")

    # One text stands for all documents of a node; clusters too large for a task are cut into blocks.
    sizes = clusters.join(signed.where("node is not null"), "node")
    sizes = sizes.groupBy("component", "node").agg(F.min("id").alias("id"), F.first("n_shingles").alias("size"))
    blocks = sizes.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("size") / BLOCK_SHINGLES)).alias("blocks")
    )
    members = sizes.join(blocks, "component").select(
        "component", "node", F.col("id").alias("chosen"), "blocks", F.expr("pmod(hash(node), blocks)").alias("block")
    )
    tiles = (
        members.join(texts, F.col("chosen").eqNullSafe(texts.id))
        .select("component", "node", "text", "block", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other"))
        .groupBy("component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
    )
    links = tiles.applyInArrow(_links_within(width, percent), "a binary, b binary")
    groups = components(links, "near-duplicate-groups")

    # The smallest id of each group, and that of the copies of a node without links.
    labelled = signed.join(groups, "node", "left").select("id", "n_shingles", "node", F.coalesce("component", "node").alias("g"))
    labelled = written(labelled, "near-duplicate-labels")
    smallest = labelled.where("g is not null").groupBy("g").agg(F.min("id").alias("least"))
    return labelled.join(smallest, "g", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("g").isNull(), F.col("id")).otherwise(F.col("least")).alias("component_id"),
        F.when(F.col("g").isNull(), F.lit(True)).otherwise(F.col("id").eqNullSafe(F.col("least"))).alias("kept"),
    )
