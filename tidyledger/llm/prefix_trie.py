"""The trie of conversations that begin alike, for sharing the work on common prefixes.

Each distinct sequence of first turns is a node.  Conversations are grouped by digests of
whole blocks of turns first: those that agree up to the end of a block are one from there
on, however many they are, and one of them stands for all.  Where a block has no sibling,
its turns are a chain of nodes that needs no further look.  Only where blocks part after a
common beginning are they compared turn by turn.

Sums over subtrees need no walk along the tree.  Every node belongs to its smallest
conversation, and a conversation that passes through a node without being its smallest has
all its own nodes below it.  So a subtree's sum is a sum over the node's members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.llm.work import joined_to_few, written

# Conversations that are written in one piece of a list of ids.
IDS_TOGETHER = 256


def _digests(*columns) -> list:
    """A 128-bit hash as two 64-bit columns, ``x`` and ``y``."""
    return [F.xxhash64(F.lit(seed), *columns).alias(name) for seed, name in ((1, "x"), (2, "y"))]


def _joined_ids(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of sorted ids of one node as texts of at most ``IDS_TOGETHER`` ids."""
    node, ids = None, []

    def piece():
        text = ",".join(map(str, ids))
        return pa.RecordBatch.from_pydict({"x": [node[0]], "y": [node[1]], "depth": [node[2]], "first": ids[:1], "ids": [text]})

    for batch in rows:
        for *own, conv in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "depth", "conv"))):
            if own != node or len(ids) == IDS_TOGETHER:
                if ids:
                    yield piece()
                node, ids = own, []
            ids.append(conv)
    if ids:
        yield piece()


def _hashed_ids(pieces: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its pieces, which come in order; holds one piece at a time."""
    node, digest = None, None

    def row():
        return pa.RecordBatch.from_pydict({"x": [node[0]], "y": [node[1]], "depth": [node[2]], "ends_sha256": [digest.hexdigest()]})

    for batch in pieces:
        for *own, text in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "depth", "ids"))):
            if own == node:
                digest.update(b",")
            else:
                if node:
                    yield row()
                node, digest = own, hashlib.sha256()
            digest.update(text.encode())
    if node:
        yield row()


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the sorted ids of the conversations that end there, joined by commas."""
    order = ["x", "y", "depth", "conv"]
    pieces = ends.repartitionByRange(*order).sortWithinPartitions(*order)
    pieces = pieces.mapInArrow(_joined_ids, "x long, y long, depth long, first long, ids string")
    pieces = pieces.repartition("x", "y", "depth").sortWithinPartitions("x", "y", "depth", "first")
    return pieces.mapInArrow(_hashed_ids, "x long, y long, depth long, ends_sha256 string")


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    block: int = 4,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """The nodes of the trie of all conversations: one row per distinct sequence of first turns.

    Turns are equal when role and text are.  They are ordered by ``turn_col``, nulls first;
    turns with the same number are ordered by a hash of role and text, and both are kept.
    A null role or text is an empty one.  ``conversations`` has the ids of all conversations
    in ``conv_col`` and is needed only if some have no turns; these end at the root.  Turns
    with a null id are left out.  Without any conversation there are no rows.

    Columns, all long but the last: ``conv_id`` (the node's smallest member), ``depth`` (0 is
    the root), ``parent_conv_id`` (the parent's ``conv_id``; null for the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (nodes without children in the subtree),
    ``saved_tokens`` (over the subtree: UTF-8 bytes of a node's last text for every member
    but one) and ``ends_sha256`` (SHA-256 of the ids of the members that end here,
    ascending and joined by commas).
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    conv = F.col(conv_col).cast("long").alias("conv")
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        conv, F.col(turn_col).alias("turn"), *_digests(role, text), F.octet_length(text).cast("long").alias("bytes")
    )
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    rows = rows.withColumn("depth", F.row_number().over(order).cast("long"))
    rows = rows.select("conv", "depth", F.floor((F.col("depth") - 1) / block).alias("block"), "bytes", *_digests("depth", "x", "y"))
    rows = written(rows, "trie-turns")
    everyone = rows.select("conv") if conversations is None else conversations.select(conv).where("conv is not null").union(rows.select("conv"))
    everyone = written(everyone.distinct(), "trie-conversations")

    # The digest of a prefix is that of all its turns with their places, combined by exclusive or.
    whole = rows.groupBy("conv", "block").agg(F.bit_xor("x").alias("bx"), F.bit_xor("y").alias("by"), F.max("depth").alias("end"))
    so_far = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = whole.select("conv", "block", "end", "bx", "by", F.bit_xor("bx").over(so_far).alias("x"), F.bit_xor("by").over(so_far).alias("y"))
    whole = written(whole.withColumn("px", F.col("x").bitwiseXOR(F.col("bx"))).withColumn("py", F.col("y").bitwiseXOR(F.col("by"))), "trie-blocks")

    # One conversation stands for all that agree up to the end of a block.
    blocks = whole.groupBy("block", "x", "y", "px", "py").agg(
        F.min("conv").alias("conv"), F.count("*").alias("n"), F.max("end").alias("end")
    )
    blocks = written(blocks, "trie-block-nodes")
    siblings = blocks.groupBy("block", "px", "py").agg(F.count("*").alias("n"), F.min("conv").alias("conv"))
    alone = siblings.where("n = 1").select("block", "conv", F.lit(True).alias("alone"))
    ends = blocks.join(alone, ["conv", "block"], "left").withColumnsRenamed({"x": "ex", "y": "ey"})
    shown = written(rows.join(ends, ["conv", "block"]), "trie-shown")
    place = ["conv", "block", "depth", "bytes", "n"]

    # A block without siblings is a chain: its inner nodes are known by conversation and depth.
    last, first = F.col("depth") == F.col("end"), F.col("depth") == F.col("block") * block + 1
    chain = shown.where("alone").select(
        *place,
        F.when(last, F.col("ex")).otherwise(F.col("conv")).alias("x"),
        F.when(last, F.col("ey")).otherwise(F.lit(0)).alias("y"),
        F.when(first, F.col("px")).otherwise(F.col("conv")).alias("px"),
        F.when(first, F.col("py")).otherwise(F.lit(0)).alias("py"),
    )
    # Where siblings part, every turn gets the digest of the prefix that it ends.
    inside = Window.partitionBy("conv", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = {c: F.col(f"p{c}").bitwiseXOR(F.bit_xor(c).over(inside)) for c in ("x", "y")}
    forked = shown.where("alone is null").select(*place, "x", "y", running["x"].alias("sx"), running["y"].alias("sy"))
    before = [F.col(f"s{c}").bitwiseXOR(F.col(c)).alias(f"p{c}") for c in ("x", "y")]
    forked = forked.select(*place, F.col("sx").alias("x"), F.col("sy").alias("y"), *before)
    places = written(chain.union(forked), "trie-places")

    node = ["depth", "x", "y"]
    nodes = places.groupBy(*node).agg(
        F.min("conv").alias("conv"), F.sum("n").alias("n"), *(F.first(c).alias(c) for c in ("bytes", "px", "py"))
    )
    root = everyone.agg(F.min("conv").alias("conv"), F.count("*").alias("n")).where("n > 0")
    none = [F.lit(0).cast("long").alias(c) for c in node]
    root = root.select(*none, "conv", "n", F.lit(0).cast("long"), F.lit(None).cast("long"), F.lit(None).cast("long"))
    nodes = written(nodes.union(root), "trie-nodes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("px").alias("x"), F.col("py").alias("y"))
    nodes = nodes.join(children.agg(F.count("*").alias("children")), node, "left").fillna(0, ["children"])
    nodes = written(nodes.withColumn("saved", (F.col("n") - 1) * F.col("bytes")), "trie-counted")

    # What each conversation's own nodes add to every subtree that it belongs to.
    own = nodes.groupBy("conv").agg(F.sum("saved").alias("saved"), F.count_if(F.col("children") == 0).alias("leaves"))
    sums = [F.sum("saved").alias("below"), F.sum("leaves").alias("leaves")]
    of_blocks = whole.join(own, "conv").groupBy("block", "x", "y").agg(F.min("conv").alias("conv"), *sums)
    of_blocks = of_blocks.select("conv", "block", F.col("below").alias("saved"), "leaves")
    of_nodes = places.join(of_blocks, ["conv", "block"]).groupBy(*node).agg(*sums)
    of_nodes = of_nodes.union(own.agg(*sums).where("leaves > 0").select(*none, "below", "leaves"))

    above = [(F.col("depth") + 1).alias("depth"), F.col("x").alias("px"), F.col("y").alias("py")]
    parents = nodes.where("children > 0").select(*above, F.col("conv").alias("parent"), "children")
    linked = joined_to_few(nodes.withColumnRenamed("children", "own"), parents, ["depth", "px", "py"], "children", nodes.count())

    finished = whole.groupBy("conv").agg(F.max_by(F.struct("x", "y", F.col("end").alias("depth")), "block").alias("at"))
    finished = everyone.join(finished, "conv", "left").select("conv", *(F.coalesce(f"at.{c}", F.lit(0)).alias(c) for c in node))
    digests = _end_digests(written(finished, "trie-ends"))
    higher = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    linked = linked.withColumn("above", F.coalesce(F.sum("saved").over(higher), F.lit(0)))
    return linked.join(of_nodes, node).join(digests, node, "left").select(
        F.col("conv").alias(conv_col),
        "depth",
        F.col("parent").alias("parent_conv_id"),
        F.col("n").alias("n_convs"),
        F.col("own").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        (F.col("below") - F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
