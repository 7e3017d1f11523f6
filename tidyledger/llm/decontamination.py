"""Benchmark items that leaked into documents, also with small changes.

An item may differ from its copy by a budget of edits in proportion to its length.  Cut
into one piece more than the budget, at least one piece of a copy is untouched, so an
exact search for all pieces at once finds every place worth a look.  There, the edit
distance is computed with bit-parallel arithmetic, a whole column at a time.  A place that
begins or ends inside a word costs an edit for each such end, so a short item, which has no
edits to spend, is found only as whole words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.arrow_text import portions

# Items are searched in groups of at most about so many characters; a group goes to every task.
GROUP_CHARS = 1 << 20
# Two of these side by side belong to one word; scripts without blanks between words are left out.
IN_WORD = re.compile(r"[^\W_\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff]{2}")


def plain(text: str) -> str:
    """Lower case, with white space as blanks; positions stay the same."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(low if len(low := c.lower()) == 1 else c for c in text)
    return lower.translate({9: " ", 10: " ", 11: " ", 12: " ", 13: " ", 160: " "})


def nearest(pattern: str, text: str, cuts: list[bool] | None = None) -> tuple[int, int]:
    """The least cost of turning ``pattern`` into any part of ``text``, and where the first such part ends.

    The cost is the edit distance, and one more for each end of the part at which ``cuts``,
    with an entry for every position from 0 to the length of the text, is true.  The column
    of the distance matrix is held as the bits of two integers, which tell where it rises
    and where it falls.
    """
    cuts = cuts or [False] * (len(text) + 1)
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        masks[c] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    rises, falls, distance = full, 0, len(pattern) + cuts[0]
    best, end = distance + cuts[0], 0
    for at, c in enumerate(text, 1):
        begins_up, begins_down = cuts[at] > cuts[at - 1], cuts[at] < cuts[at - 1]
        same = masks.get(c, 0) | begins_down
        diagonal = (((same & rises) + rises) ^ rises) | same | falls
        right_up, right_down = falls | ~(diagonal | rises) & full, rises & diagonal
        distance += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = right_up << 1 | begins_up, right_down << 1 | begins_down
        rises, falls = (right_down | ~(diagonal | right_up)) & full, right_up & diagonal & full
        if distance + cuts[at] < best:
            best, end = distance + cuts[at], at
    return best, end


def word_cuts(text: str, start: int, end: int) -> list[bool]:
    """For each position from ``start`` to ``end``, whether a word of ``text`` goes on across it."""
    return [at > 0 and IN_WORD.match(text, at - 1, at + 1) is not None for at in range(start, end + 1)]


def _merged(regions: list[list[int]], shared: int) -> list[list[int]]:
    """The regions in order, those with ``shared`` characters in common as one."""
    out: list[list[int]] = []
    for low, high in sorted(regions):
        if out and low + shared <= out[-1][1]:
            out[-1][1] = max(high, out[-1][1])
        else:
            out.append([low, high])
    return out


class Search:
    """All pieces of a group of items in one automaton."""

    def __init__(self, items: list[tuple], chars_per_edit: int):
        self.items = [(item, plain(text), len(text) // chars_per_edit) for item, text in items]
        places = defaultdict(list)
        for i, (_, text, budget) in enumerate(self.items):
            bounds = [len(text) * j // (budget + 1) for j in range(budget + 2)]
            for start, end in zip(bounds, bounds[1:]):
                places[text[start:end]].append((i, start))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in places.items():
            self.automaton.add_word(piece, (len(piece), owners))
        self.automaton.make_automaton()

    def leaks(self, text: str) -> list[dict]:
        text = plain(text)
        regions: dict[int, list[list[int]]] = defaultdict(list)
        exact: dict[int, int] = {}
        for last, (length, owners) in self.automaton.iter(text):
            for i, offset in owners:
                _, item, budget = self.items[i]
                start = last + 1 - length - offset
                if not budget:  # the piece is the whole item
                    if i not in exact and not any(word_cuts(text, start, start) + word_cuts(text, last + 1, last + 1)):
                        exact[i] = start
                    continue
                low, high = max(0, start - budget), min(len(text), start + len(item) + budget)
                if high - low < len(item) - budget:
                    continue
                near = len(item) - budget
                if regions[i] and low + near <= regions[i][-1][1] and regions[i][-1][0] + near <= high:
                    regions[i][-1] = [min(low, regions[i][-1][0]), max(high, regions[i][-1][1])]
                else:
                    regions[i].append([low, high])
        found = [
            {"item_id": self.items[i][0], "distance": 0, "start": start, "end": start + len(self.items[i][1])}
            for i, start in exact.items()
        ]
        for i, places in regions.items():
            name, item, budget = self.items[i]
            for low, high in _merged(places, len(item) - budget):
                cuts = word_cuts(text, low, high)
                cost, end = nearest(item, text[low:high], cuts)
                if cost <= budget:
                    _, back = nearest(item[::-1], text[low : low + end][::-1], cuts[end::-1])
                    distance = cost - cuts[end] - cuts[end - back]
                    found.append({"item_id": name, "distance": distance, "start": low + end - back, "end": low + end})
                    break
        return sorted(found, key=lambda f: (f["start"], f["end"]))


def _item_groups(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """The distinct items, in groups of bounded size; those without a letter or digit are left out."""
    rows = items.select(F.col(id_col).cast("long").alias("id"), F.trim(text_col).alias("text")).distinct()
    rows = rows.where(F.col("text").rlike(r"[\p{L}\p{N}]"))
    chars = rows.agg(F.sum(F.char_length("text"))).first()[0] or 0
    groups = chars // GROUP_CHARS + 1
    for g in range(groups if chars else 0):
        own = rows.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == g).collect()
        yield sorted(map(tuple, own), key=lambda r: (r[0] is None, r))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    chars_per_edit: int = 16,
    output: str = "leaks",
) -> DataFrame:
    """Add the items that each document contains, as an array of ``item_id, distance, start, end``.

    An item counts when some part of the text, case and kind of white space aside, differs
    from it by at most one edit for every ``chars_per_edit`` characters of the item.  An end
    of that part inside a word counts as one edit, though not in the reported ``distance``.
    Each item is reported once, at its first place, by code points with the end exclusive.
    Items without a letter or digit are left out.  A null or empty text, or no items, gives
    an empty array.  A column named like ``output`` is replaced.
    """
    kept = [c for c in docs.columns if c != output]
    kind = "array<struct<item_id:long,distance:int,start:int,end:int>>"
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), f"`{output}` {kind}"])
    arrow = pa.list_(
        pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
    )
    found = docs.select(*kept, F.array().cast(kind).alias(output))
    for group in _item_groups(items, item_id_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(group)

        def run(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            search = Search(shared.value, chars_per_edit)
            for batch in portions(batches, text_col):
                texts, before = batch.column(text_col).to_pylist(), batch.column(output).to_pylist()
                leaks = pa.array([old + (search.leaks(t) if t else []) for old, t in zip(before, texts)], arrow)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), leaks], [*kept, output])

        found = found.mapInArrow(run, schema)
    return found
