"""Chat training texts from reply trees.

Messages form trees by their parent.  The chosen root-to-leaf paths become one text each,
in which a template marks the turns, with the spans that a model learns from.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.llm.work import written

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without control strings: every ``<|`` gets a backslash between, and one more if it has some."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_turns(turns: Iterable[tuple[str | None, str | None]], learn: str = "assistant") -> tuple[str, list[int]]:
    """One text for a conversation, and the bounds (start, end, start, ...) of what ``learn`` says in it."""
    parts, bounds, length = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape_role(role or '')}\n", escape(text or "")
        if role == learn:
            bounds += [length + len(head), length + len(head) + len(body)]
        parts += [head, body, END, "\n"]
        length += len(head) + len(body) + len(END) + 1
    return "".join(parts), bounds


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that ``format_turns`` was given; nulls come back as empty strings."""
    return [(unescape_role(role), unescape(text)) for role, text in TURN.findall(formatted)]


def chosen_leaves(messages: DataFrame, per_tree: int) -> tuple[DataFrame, list[DataFrame]]:
    """The leaves whose root-to-leaf paths have the highest total scores, and jump tables to ancestors.

    ``messages`` has ``tree, node, parent, score``.  A table's ``jump`` leads twice as far
    up as the one before, so a path of n messages takes about log n self-joins.
    """
    step = written(
        messages.select("tree", "node", F.col("parent").alias("jump"), F.col("score").cast("double").alias("total")),
        "reply-jumps",
    )
    jumps = [step]
    while not step.where("jump is not null").isEmpty():
        above = step.select("tree", F.col("node").alias("jump"), F.col("jump").alias("next"), F.col("total").alias("more"))
        step = step.join(above, ["tree", "jump"], "left").select(
            "tree", "node", F.col("next").alias("jump"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total")
        )
        step = written(step, "reply-jumps")
        jumps.append(step)
    parents = messages.where("parent is not null").select("tree", F.col("parent").alias("node")).distinct()
    best = Window.partitionBy("tree").orderBy(F.desc("total"), "node")
    leaves = step.join(parents, ["tree", "node"], "left_anti").withColumn("rank", F.row_number().over(best))
    return leaves.where(F.col("rank") <= per_tree).select("tree", "rank", "node"), jumps


def conversations(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The best-scored paths of each reply tree: ``(tree, rank, turns)``, turns from the root on.

    ``messages`` has ``tree, node, parent, score, role, text`` with unique ``(tree, node)``
    and node ids that grow from parent to child.  A null parent marks a root, and a null
    score counts as 0.  Equal totals go to the smaller leaf.  No messages give no rows.
    Messages with a null ``tree`` form a tree of their own.
    """
    # Unlike a null, a struct that holds one equals itself in joins.
    messages = messages.withColumn("tree", F.struct("tree"))
    links = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    leaves, jumps = chosen_leaves(links, per_tree)
    # The ancestors of a leaf: from the longest jump to the shortest, each doubles what is reached.
    path = written(leaves, "reply-paths")
    for jump in reversed(jumps[:-1]):
        further = path.join(jump.where("jump is not null"), ["tree", "node"]).select("tree", "rank", F.col("jump").alias("node"))
        path = written(path.union(further), "reply-paths")
    turn = F.struct("node", "role", "text")
    said = path.join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
    turns = said.groupBy("tree", "rank").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.withColumn("tree", F.col("tree.tree"))


def _format(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made = [format_turns((t["role"], t["text"]) for t in turns) for turns in batch.column("turns").to_pylist()]
        columns = [pa.array([m[0] for m in made], pa.string()), pa.array([m[1] for m in made], pa.list_(pa.int64()))]
        names = [n for n in batch.schema.names if n != "turns"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, names), *columns], [*names, "formatted", "learned"])


def format_conversations(chosen: DataFrame) -> DataFrame:
    """Replace ``turns`` by the ``formatted`` text and the bounds of its ``learned`` spans, in code points."""
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema if f.name != "turns"]
    return chosen.mapInArrow(_format, ", ".join([*kept, "formatted string", "learned array<long>"]))


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, bounds = batch.column("formatted").to_pylist(), batch.column("learned").to_pylist()
        turns = [[{"role": r, "text": t} for r, t in parse_turns(text)] for text in texts]
        learned = [
            "".join(unescape(text[start:end]) for start, end in zip(own[::2], own[1::2])) for text, own in zip(texts, bounds)
        ]
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(turns, kind), pa.array(learned, pa.string())],
            [*batch.schema.names, "turns", "learned_text"],
        )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Add the ``turns`` that a formatted text holds, and all ``learned_text`` under its spans."""
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in formatted.schema]
    return formatted.mapInArrow(
        _read, ", ".join([*kept, "turns array<struct<role:string,text:string>>", "learned_text string"])
    )


def as_replies(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Plain conversations as reply trees in which every turn answers the one before.

    Turns with the same number follow each other by role and text, so repeated rows are
    repeated turns.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    rows = turns.select(F.col(id_col).alias("tree"), F.col(turn_col).alias("turn"), "role", "text")
    numbered = rows.withColumn("node", F.row_number().over(order).cast("long"))
    parent = F.when(F.col("node") > 1, F.col("node") - 1)
    return numbered.select("tree", "node", parent.alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def conversation_digests(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Format every conversation and return, read back from the texts, sizes and digests of what they hold."""
    read = read_conversations(format_conversations(conversations(as_replies(turns, id_col))))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        F.col("tree").alias(id_col),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length("learned_text").cast("long").alias("loss_chars"),
        F.sha2("learned_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
