"""Byte-level BPE: token ids of whole texts, and texts of token ids.

A text is split by a pattern and each part is merged on its own.  Merges come from a
queue with one bucket per merge rank: a bucket holds positions in a linked list of
tokens, and a bitmap over the ranks, with a bitmap over its words above it, finds the
lowest rank that has any.  Entries whose pair has changed since are skipped.  The cost
of a part grows in proportion to its length, so a part of a million letters is no harder
than many short ones.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.arrow_text import lists, portions

# How texts are split for the 50k vocabularies: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_RANKS_BYTES = 64 << 20


class RankQueue:
    """Positions by merge rank; ``pop`` gives the leftmost position of the lowest rank.

    The bitmap has two levels of about as many bits as words, so that finding a rank
    takes two find-first-set steps.
    """

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self.shift = (ranks.bit_length() + 1) // 2
        self.within = (1 << self.shift) - 1
        self.words = [0] * ((ranks >> self.shift) + 1)
        self.used = 0  # which words have any bit

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket:
            heappush(bucket, position)
            return
        self.buckets[rank] = [position]
        word = rank >> self.shift
        self.words[word] |= 1 << (rank & self.within)
        self.used |= 1 << word

    def pop(self) -> tuple[int, int] | None:
        used = self.used
        if not used:
            return None
        word = (used & -used).bit_length() - 1
        bits = self.words[word]
        lowest = bits & -bits
        rank = word << self.shift | lowest.bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        del self.buckets[rank]
        self.words[word] = bits ^ lowest
        if bits == lowest:
            self.used = used & (used - 1)
        return rank, bucket[0]


class PartIds(dict):
    """The ids of a part of a text as packed 32-bit integers, worked out when first asked for.

    Short parts are remembered, up to ``limit`` of them.
    """

    def __init__(self, ranks: dict[bytes, int], limit: int = 1_000_000):
        super().__init__()
        self.ranks, self.limit = ranks, limit
        self.queue = RankQueue(max(ranks.values()) + 1)

    def __missing__(self, part: str) -> bytes:
        ids = np.array(self.merged(part.encode()), np.int32).tobytes()
        if len(part) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[part] = ids
        return ids

    def merged(self, part: bytes) -> list[int]:
        ranks, queue = self.ranks, self.queue
        if part in ranks:
            return [ranks[part]]
        rank_of, push, pop = ranks.get, queue.push, queue.pop
        n = len(part)
        end = list(range(1, n + 1))  # where the token that starts here ends; 0 when merged away
        before = list(range(-1, n - 1))
        due = [rank_of(part[at : at + 2], -1) for at in range(n - 1)]  # the rank of the pair that starts here
        due.append(-1)
        for at, rank in enumerate(due):
            if rank >= 0:
                push(rank, at)
        while (entry := pop()) is not None:
            rank, at = entry
            if due[at] != rank:
                continue
            middle = end[at]
            after = end[at] = end[middle]
            end[middle], due[middle], due[at] = 0, -1, -1
            if after < n:
                before[after] = at
                due[at] = rank = rank_of(part[at : end[after]], -1)
                if rank >= 0:
                    push(rank, at)
            left = before[at]
            if left >= 0:
                due[left] = rank = rank_of(part[left:after], -1)
                if rank >= 0:
                    push(rank, left)
        ids, at = [], 0
        while at < n:
            ids.append(ranks[part[at : end[at]]])
            at = end[at]
        return ids


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Merge ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


_parts: dict[bytes, PartIds] = {}


def part_ids(content: bytes) -> PartIds:
    """One table of parts per Python worker and vocabulary, kept between tasks."""
    name = hashlib.sha256(content).digest()
    if name not in _parts:
        _parts.clear()
        _parts[name] = PartIds(read_ranks(content))
    return _parts[name]


def load_vocabulary(path: str) -> bytes:
    """The content of a rank file, which is sent to every task; at most 64 MB."""
    with open(path, "rb") as file:
        content = file.read(MAX_RANKS_BYTES + 1)
    if len(content) > MAX_RANKS_BYTES:
        raise ValueError(f"{path} holds more than {MAX_RANKS_BYTES} bytes, too many to send to every task")
    return content


def _with_column(df: DataFrame, convert, source: str, target: str, kind: str) -> DataFrame:
    """``df`` with column ``target``, which ``convert`` makes from Arrow arrays of column ``source``."""
    kept = [c for c in df.columns if c != target]
    schema = ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept), f"`{target}` {kind}"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = convert()
        for batch in portions(batches, source) if kind != "binary" else batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), make(batch.column(source))], [*kept, target])

    return df.mapInArrow(run, schema)


def encode(
    df: DataFrame, vocabulary: bytes, text_col: str = "text", output: str = "token_ids", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add the token ids of each whole text as an array of integers.

    Strings that look like special tokens are ordinary text.  A null or empty text has
    an empty array.  A column named like ``output`` is replaced; all others stay.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def convert():
        parts, split = part_ids(shared.value), regex.compile(pattern).findall

        def make(texts: pa.Array) -> pa.Array:
            packed = [b"".join(map(parts.__getitem__, split(t))) if t else b"" for t in texts.to_pylist()]
            return lists(np.frombuffer(b"".join(packed), np.int32), np.array([len(p) // 4 for p in packed], np.int64))

        return make

    return _with_column(df, convert, text_col, output, "array<int>")


def decode(df: DataFrame, vocabulary: bytes, ids_col: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add the bytes that each array of token ids stands for; null for a null array.

    Bytes, since ids may be cut within a character.  An id outside the vocabulary fails
    the job.  A column named like ``output`` is replaced; all others stay.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def convert():
        tokens = {rank: token for token, rank in part_ids(shared.value).ranks.items()}

        def make(ids: pa.Array) -> pa.Array:
            rows = (ids[i].values for i in range(len(ids)))
            return pa.array(
                [None if row is None else b"".join(map(tokens.__getitem__, row.to_numpy().tolist())) for row in rows],
                pa.binary(),
            )

        return make

    return _with_column(df, convert, ids_col, output, "binary")


def token_digests(df: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, the number of tokens and digests of its ids and of the text they decode to."""
    texts = df.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    encoded = encode(texts, vocabulary).select(id_col, "token_ids")
    return decode(encoded, vocabulary).select(
        id_col,
        F.size("token_ids").alias("n_tokens").cast("long"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
