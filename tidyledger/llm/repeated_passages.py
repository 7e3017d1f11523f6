"""Removal of passages that occur more than once, exact to the byte.

Suffixes are ordered only through the length of a passage, by digits from the left: after
each pass, suffixes that are alone in their group are done and only equal ones go on.  The
groups after the last pass are exactly the repeated passages.  Two things keep the passes
small:

* The first digit is taken at a passage's anchor, the place with the least hash among those
  in its first bytes.  Equal passages have equal anchors, and one anchor serves dozens of
  suffixes.
* The second digit spans all passages of an anchor.  Where it is repeated, all of them are.
  Single suffixes are told apart, by a third digit, only where repeated text begins or ends.

Digits are hashes, doubled in length like the ranks of a suffix array.  Wherever two passages
count as equal, at least 96 bits agree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.llm.arrow_text import joined_bytes, portions
from tidyledger.llm.shingles import constants, mix
from tidyledger.llm.work import sent_if_small, written

# Rows are known by two hashes of id and text, of 64 and 32 bits.
ROW = ["row", "side"]
# Bytes of text that are hashed at once; their hashes fit into a CPU's cache.
PORTION = 256 << 10
_NONE = np.uint64(2**64 - 1)


def _sliding(values: np.ndarray, reach: int, pick: np.ufunc, filler: np.uint64) -> np.ndarray:
    """``pick`` over each value and the ``reach`` ones after it."""
    n, width = len(values), reach + 1
    padded = np.full((n // width + 2) * width, filler, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    to_end = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    from_start = pick.accumulate(blocks, axis=1).reshape(-1)
    return pick(to_end[:n], from_start[reach : reach + n])


class Digits:
    """Hashes of substrings of texts that lie end to end, for passages of ``length`` bytes."""

    def __init__(self, raw: np.ndarray, offsets: np.ndarray, length: int):
        self.length = length
        self.gram = length * 2 // 3
        self.reach = length - self.gram  # how far into a passage its anchor lies at most
        sizes = np.diff(offsets)
        self.begins, self.ends = np.repeat(offsets[:-1], sizes), np.repeat(offsets[1:], sizes)
        digits, self.step = constants(256, 9)[raw], 1
        while self.step * 2 <= self.gram:
            digits = self._joined(digits, self.step)
            self.step *= 2
        self.base = digits
        places = np.arange(len(raw))
        self.order = self._joined(digits, self.gram - self.step)
        self.order[places + self.gram > self.ends] = _NONE
        # The least first digit of each passage, by the passage's start; 0 where none fits.
        self.least = _sliding(self.order, self.reach, np.minimum, _NONE)
        self.least[places + length > self.ends] = 0

    @staticmethod
    def _joined(digits: np.ndarray, apart: int) -> np.ndarray:
        """The hash of each substring together with the one that starts ``apart`` bytes later."""
        out = digits * np.uint64(0x9E3779B97F4A7C15)
        if apart < len(out):
            out[: len(out) - apart] += digits[apart:]
        out ^= out >> np.uint64(29)
        out *= np.uint64(0xBF58476D1CE4E5B9)
        out ^= out >> np.uint64(32)
        return out

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hashes of substrings of one to four steps: those at both of their ends, and up to two between, cover them."""
        both = mix(mix(self.base[starts]) + self.base[ends - self.step] * np.uint64(3) + (ends - starts).astype(np.uint64))
        for steps in (1, 2):
            long = np.flatnonzero(ends - starts > (steps + 1) * self.step)
            both[long] = mix(both[long] + self.base[starts[long] + steps * self.step] * np.uint64(5))
        return both

    def anchors(self) -> np.ndarray:
        wanted = _sliding(self.least[::-1], self.reach, np.maximum, np.uint64(0))[::-1]
        return np.flatnonzero((self.order == wanted) & (wanted != 0) & (wanted != _NONE))

    def around(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where all passages with each anchor begin and end, as far as the text goes."""
        low = np.maximum(anchors - self.reach, self.begins[anchors])
        return low, np.minimum(anchors + self.length, self.ends[anchors])


def _anchor_rows(length: int):
    """Each anchor with its first digit and the second, which spans all passages that have it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text", PORTION):
            raw, offsets = joined_bytes(batch.column("text"))
            digits = Digits(raw, offsets, length)
            at = digits.anchors()
            low, high = digits.around(at)
            second = mix(digits.between(low, high) + (at - low).astype(np.uint64))
            owner = np.searchsorted(offsets, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).take(pa.array(owner)) for c in ROW),
                    pa.array((at - offsets[owner]).astype(np.int32)),
                    pa.array(digits.order[at].view(np.int64)),
                    pa.array(second.view(np.int64)),
                ],
                [*ROW, "place", "first", "second"],
            )

    return run


def _suffix_rows(length: int):
    """The passages of the anchors at ``places``, one by one, with the digit of their whole length."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text", PORTION):
            raw, offsets = joined_bytes(batch.column("text"))
            digits = Digits(raw, offsets, length)
            places = batch.column("places")
            at = places.flatten().to_numpy() + np.repeat(offsets[:-1], places.value_lengths().to_numpy())
            starts = at[:, None] - np.arange(digits.reach + 1)
            own = (starts >= digits.begins[at][:, None]) & (digits.least[np.maximum(starts, 0)] == digits.order[at][:, None])
            starts = np.unique(starts[own])
            owner = np.searchsorted(offsets, starts, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).take(pa.array(owner)) for c in ROW),
                    pa.array((starts - offsets[owner]).astype(np.int32)),
                    pa.array(digits.between(starts, starts + length).view(np.int64)),
                    pa.array((digits.least[starts] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                ],
                [*ROW, "place", "whole", "anchor"],
            )

    return run


def repeated_spans(rows: DataFrame, length: int) -> DataFrame:
    """Where passages of ``length`` bytes that occur again lie: ``(row, side, spans)``, spans as ``start, end``.

    ``rows`` has ``row, side, text``, where rows with the same two numbers have the same
    text.  Spans are in order and do not touch.
    """
    anchors = rows.mapInArrow(_anchor_rows(length), "row long, side int, place int, first long, second long")
    anchors = written(anchors, "passage-anchors")
    # Most anchors are alone in their first digit and done.
    firsts = anchors.groupBy("first").agg(F.count("*").alias("n")).where("n > 1").select("first")
    anchors = written(anchors.join(firsts.hint("merge"), "first"), "passage-equal")
    seconds = anchors.groupBy("first", "second").agg(F.count("*").alias("n"))
    fewest = seconds.groupBy("first").agg(F.min("n").alias("fewest"))
    seconds = written(seconds.join(fewest, "first"), "passage-groups")
    equal = written(anchors.join(seconds, ["first", "second"]), "passage-counted")

    reach = length - length * 2 // 3
    around = equal.where("n > 1").select(
        *ROW, F.greatest(F.col("place") - reach, F.lit(0)).alias("start"), (F.col("place") + length).alias("end")
    )
    # Anchors alone in their second digit are open, and one of each other group stands against them.
    alone = equal.where("n = 1").select(*ROW, "place")
    others = equal.where("n > 1 and fewest = 1").groupBy("first", "second").agg(F.min(F.struct(*ROW, "place")).alias("one"))
    open_ = alone.union(others.select("one.*")).groupBy(*ROW).agg(F.collect_set("place").alias("places"))
    open_ = sent_if_small(written(open_, "passage-open"))
    suffixes = rows.join(open_, ROW).mapInArrow(_suffix_rows(length), "row long, side int, place int, whole long, anchor int")
    suffixes = written(suffixes, "passage-suffixes")
    again = suffixes.groupBy("whole", "anchor").agg(F.count("*").alias("n")).where("n > 1").select("whole", "anchor")
    single = suffixes.join(again.hint("merge"), ["whole", "anchor"]).select(*ROW, F.col("place").alias("start"), (F.col("place") + length).alias("end"))

    in_text = Window.partitionBy(*ROW).orderBy("start")
    earlier = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    runs = around.union(single).withColumn("apart", F.coalesce(F.col("start") > earlier, F.lit(True)).cast("int"))
    runs = runs.withColumn("run", F.sum("apart").over(in_text.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = runs.groupBy(*ROW, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return runs.groupBy(*ROW).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def _without_spans(kept: list[str], text_col: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, text_col):
            texts, removed, spans = [], [], []
            for text, own in zip(batch.column(text_col).cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()):
                text, parts, at = text or b"", [], 0
                for span in own or ():
                    parts.append(text[at : span["start"]])
                    at = min(span["end"], len(text))
                texts.append(b"".join([*parts, text[at:]]))
                removed.append(len(text) - len(texts[-1]))
                spans.append(len(parts))
            new = [pa.array(texts, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), *new], [*kept, "kept_bytes", "n_removed", "n_spans"]
            )

    return run


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    All occurrences go, in the same document too, and overlapping ones count.  Returns one
    row per row of ``docs``: the id, ``n_bytes`` of the text, ``kept_bytes`` (what remains,
    as binary, since a cut may fall within a character), ``n_removed`` bytes and ``n_spans``
    (removed runs).  A null text is an empty one.  A repeated row is a repetition of its
    whole text.
    """
    if length < 20:
        raise ValueError("passages need 20 bytes at least")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    rows = rows.withColumns({"row": F.xxhash64("id", "text"), "side": F.hash("text", "id")})
    long = rows.where(F.octet_length("text") >= length).select(*ROW, "text")
    spans = sent_if_small(written(repeated_spans(long, length), "passage-spans"))
    kind = docs.schema[id_col].dataType.simpleString()
    cut = rows.join(spans, ROW, "left").withColumn("n_bytes", F.octet_length("text").cast("long"))
    schema = f"id {kind}, n_bytes long, kept_bytes binary, n_removed long, n_spans long"
    return cut.mapInArrow(_without_spans(["id", "n_bytes"], "text"), schema).withColumnRenamed("id", id_col)
