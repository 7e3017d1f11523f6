"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut the same bytes.  Tokens that share bytes are linked, and where both end
at once a group of corresponding tokens ends.  How often two tokens correspond is known only
after all documents were read, so links are counted outside memory:

1. A block of documents becomes sorted runs of (token pair, document) records, split by the
   low bits of the first token's id and compressed.  The runs are written.
2. Runs of the same part are merged through a heap, some dozens at a time, until one is left
   that has the count of every pair.  A part holds all pairs of its tokens in the order of
   the first token, so the highest count of each token is at hand.
3. The runs of the blocks pass by those counts once more, and each document gets its sums.

Frequent pairs are counted within each block first, so they cost one entry a block, however
many documents have them.  The two vocabularies bound how large a part can grow.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.arrow_text import portions
from tidyledger.llm.byte_pairs import SPLIT_PATTERN, part_ids, read_ranks
from tidyledger.llm.work import written

PARTS = 64
BLOCK_BYTES = 4 << 20
PAGE = 1 << 16  # records that are compressed together
MERGED_TOGETHER = 32
BLOCKS_TOGETHER = 1024  # blocks that read the counts of a part together
# The pattern matcher of the first tokenizer can't take longer runs of white space.
LONG_BLANK = regex.compile(r"\s{10000}")


def pack(*columns: np.ndarray) -> bytes:
    """Columns of equally many integers below 2**32, byte by byte of their rank, compressed."""
    planes = np.stack(columns).astype("<u4").view(np.uint8).reshape(len(columns), -1, 4)
    return zstandard.ZstdCompressor(level=1).compress(planes.transpose(0, 2, 1).tobytes())


def unpack(packed: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(columns, 4, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4")[..., 0].astype(np.int64)


def in_pages(pairs: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """A sorted run as compressed pages.  Counts may be longer than 32 bits."""
    return [
        pack(pairs[at : at + PAGE], counts[at : at + PAGE] & 0xFFFFFFFF, counts[at : at + PAGE] >> 32)
        for at in range(0, len(pairs), PAGE)
    ]


def from_page(page: bytes) -> tuple[np.ndarray, np.ndarray]:
    pairs, low, high = unpack(page, 3)
    return pairs, low | high << 32


def merge_runs(runs: Iterable[Iterable[bytes]]) -> Iterator[bytes]:
    """Merge sorted runs into one and add up the counts of equal pairs; holds one page of each run.

    The heap has the last pair of each open page.  All pairs up to the least of these are
    complete and leave together.
    """
    runs = [iter(run) for run in runs]
    pages, heap = {}, []
    for i, run in enumerate(runs):
        if page := next(run, None):
            pages[i] = from_page(page)
            heap.append((int(pages[i][0][-1]), i))
    heapify(heap)
    ready, waiting = [], 0
    while heap:
        last, done = heap[0][0], []
        for i, (pairs, counts) in pages.items():
            cut = int(np.searchsorted(pairs, last, side="right"))
            done.append((pairs[:cut], counts[:cut]))
            pages[i] = pairs[cut:], counts[cut:]
        while heap and heap[0][0] == last:
            _, i = heappop(heap)
            if page := next(runs[i], None):
                pages[i] = from_page(page)
                heappush(heap, (int(pages[i][0][-1]), i))
            else:
                del pages[i]
        pairs, counts = map(np.concatenate, zip(*done))
        order = np.argsort(pairs, kind="stable")
        pairs, counts = pairs[order], counts[order]
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        ready.append((pairs[starts], np.add.reduceat(counts, starts)))
        waiting += len(starts)
        if waiting >= PAGE or not heap:
            yield from in_pages(*map(np.concatenate, zip(*ready)))
            ready, waiting = [], 0


class Tokenizers:
    """A byte-level BPE tokenizer (A) and a SentencePiece model (B), and what their tokens look like."""

    def __init__(self, ranks: bytes, pieces: bytes):
        first = read_ranks(ranks)
        self.content = ranks
        self.encoding = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=first, special_tokens={})
        self.model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        ids = range(self.model.vocab_size())
        self.pieces = [
            bytes([int(self.model.id_to_piece(i)[3:-1], 16)]) if self.model.is_byte(i) else self.model.id_to_piece(i).replace("▁", " ").encode()
            for i in ids
        ]
        self.a_bytes = np.zeros(max(first.values()) + 1, np.int64)
        self.a_bytes[list(first.values())] = [len(t) for t in first]
        self.b_bytes = np.array([len(p) for p in self.pieces])
        # Ids as text, with the sign that follows: within a group, at its end, at the text's end.
        self.a_text = np.array([[f"{i}{sign}" for i in range(len(self.a_bytes))] for sign in ",|"], object)
        self.b_text = np.array([[f"{i}{sign}" for i in ids] for sign in (",", ";", "")], object)
        self.rows = -(-len(self.a_bytes) // PARTS)  # first tokens in a part

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids by A of the text after a space, and by B, which adds the space; None where B's tokens lose a byte."""
        second = self.model.encode(text, num_threads=1)
        text = " " + text
        if b"".join(map(self.pieces.__getitem__, second)) != text.encode():
            return None
        if len(text) > 10_000 and LONG_BLANK.search(text):
            own = part_ids(self.content)
            first = np.frombuffer(b"".join(map(own.__getitem__, regex.findall(SPLIT_PATTERN, text))), np.int32)
        else:
            first = self.encoding.encode_to_numpy(text, disallowed_special=())
        return first.astype(np.int64), np.array(second, np.int64)


@functools.lru_cache(maxsize=1)
def _tokenizers(ranks: bytes, pieces: bytes) -> Tokenizers:
    """One pair of tokenizers per Python worker, kept between tasks."""
    return Tokenizers(ranks, pieces)


def align(texts: list[str | None], both: Tokenizers) -> tuple[dict[str, np.ndarray], list[str], tuple[np.ndarray, ...]]:
    """Counts per text, the groups of each as text, and the links as arrays of A id, B id and text number."""
    coded = {i: ids for i, text in enumerate(texts) if text and (ids := both.encode(text))}
    counts = {name: np.zeros(len(texts), np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
    groups = [""] * len(texts)
    none = np.zeros(0, np.int64)
    if not coded:
        return counts, groups, (none, none, none)
    at = np.array(list(coded))
    a, b = (np.concatenate(ids) for ids in zip(*coded.values()))
    n_a, n_b = (np.array([len(ids[side]) for ids in coded.values()]) for side in (0, 1))
    owner = np.repeat(at, n_a)
    # Texts lie end to end and both tokenizers cut all their bytes, so no link leaves a text.
    ends_a, ends_b = np.cumsum(both.a_bytes[a]), np.cumsum(both.b_bytes[b])
    first = np.searchsorted(ends_b, ends_a - both.a_bytes[a], side="right")
    last = np.searchsorted(ends_b, ends_a)
    links = last - first + 1
    other = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links - first, links)
    closes_a = ends_b[last] == ends_a
    closes_b = ends_a[np.searchsorted(ends_a, ends_b)] == ends_b
    starts = np.cumsum(n_a) - n_a
    for name, values in zip(counts, (n_a, n_b, np.add.reduceat(closes_a.astype(np.int64), starts), np.add.reduceat(links, starts))):
        counts[name][at] = values

    # Tokens of both sides in one row: a group's A tokens before its B tokens.
    group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
    ending = closes_b.astype(np.int64)
    ending[np.cumsum(n_b) - 1] = 2
    signs = np.empty(len(a) + len(b), object)
    signs[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = both.a_text[closes_a.astype(np.int64), a]
    signs[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = both.b_text[ending, b]
    signs, end = signs.tolist(), 0
    for i, size in zip(at.tolist(), (n_a + n_b).tolist()):
        groups[i] = "".join(signs[end : end + size])
        end += size
    return counts, groups, (np.repeat(a, links), b[other], np.repeat(owner, links))


RUN = {"part": pa.int32(), "pages": pa.list_(pa.binary()), "postings": pa.binary()}
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _runs_of_blocks(shared, digests: bool):
    """Rows of two kinds: one for each document, and one for each part of a block with its records."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(*shared.value)
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(portions(batches, "text", BLOCK_BYTES)):
            n, block = batch.num_rows, task + number
            counts, groups, (a, b, slots) = align(batch.column("text").to_pylist(), both)
            if digests:
                groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * n), pa.array(range(n), pa.int32()), batch.column("id"), *(pa.array(counts[c]) for c in COUNTS)]
                + [pa.array(groups), *(pa.nulls(n, kind) for kind in RUN.values())],
                ["block", "slot", "id", *COUNTS, "groups", *RUN],
            )
            if not len(a):
                continue
            # Records in the order of part, A id, B id and document; repeated ones become one with a count.
            pairs = ((a % PARTS) * both.rows + a // PARTS) * len(both.pieces) + b
            records = np.sort(pairs << 32 | slots)
            starts = np.flatnonzero(np.diff(records, prepend=-1))
            times = np.diff(starts, append=len(records))
            pairs, slots = records[starts] >> 32, records[starts] & 0xFFFFFFFF
            firsts = np.flatnonzero(np.diff(pairs, prepend=-1))
            documents = np.diff(firsts, append=len(pairs))
            cuts = np.searchsorted(pairs[firsts], np.arange(PARTS + 1) * both.rows * len(both.pieces))
            bounds = np.append(firsts, len(pairs))[cuts]
            used = np.flatnonzero(np.diff(cuts)).tolist()
            pages = [in_pages(pairs[firsts[cuts[p] : cuts[p + 1]]], documents[cuts[p] : cuts[p + 1]]) for p in used]
            postings = [pack(slots[bounds[p] : bounds[p + 1]], times[bounds[p] : bounds[p + 1]]) for p in used]
            size = len(used)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * size), pa.nulls(size, pa.int32()), pa.nulls(size, batch.column("id").type)]
                + [*(pa.nulls(size, pa.int64()) for _ in COUNTS), pa.nulls(size, pa.string())]
                + [pa.array(used, pa.int32()), pa.array(pages, RUN["pages"]), pa.array(postings, pa.binary())],
                ["block", "slot", "id", *COUNTS, "groups", *RUN],
            )

    return run


def _merged(runs: pa.Table) -> pa.Table:
    pages = list(merge_runs([p.as_py() for p in run] for run in runs.column("pages")))
    return pa.table({"part": runs.column("part")[:1], "block": runs.column("block")[:1], "pages": pa.array([pages], RUN["pages"])})


def _sums_of_blocks(_, runs: pa.Table, counts: pa.Table) -> pa.Table:
    """For the records of some blocks: per document, links that are their A id's most frequent, and all counts added up."""
    pairs, counts_of = map(np.concatenate, zip(*map(from_page, counts.column("pages")[0].as_py())))
    second = counts.column("second")[0].as_py()
    starts = np.flatnonzero(np.diff(pairs // second, prepend=-1))
    highest = np.repeat(np.maximum.reduceat(counts_of, starts), np.diff(starts, append=len(pairs)))
    best, sums = [], []
    for pages, postings in zip(runs.column("pages"), runs.column("postings")):
        own, documents = map(np.concatenate, zip(*map(from_page, pages.as_py())))
        at = np.repeat(np.searchsorted(pairs, own), documents)
        slots, times = unpack(postings.as_py(), 2)
        best.append(pack(np.bincount(slots, times * (counts_of[at] == highest[at]))))
        total = np.bincount(slots, times * counts_of[at]).astype(np.int64)
        sums.append(pack(total & 0xFFFFFFFF, total >> 32))
    return pa.table({"block": runs.column("block"), "best": pa.array(best, pa.binary()), "sums": pa.array(sums, pa.binary())})


def _sums_of_documents(parts: pa.Table) -> pa.Table:
    best, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for few, all_ in zip(parts.column("best"), parts.column("sums")):
        few, (low, high) = unpack(few.as_py(), 1)[0], unpack(all_.as_py(), 2)
        if len(few) > len(best):
            best, sums = (np.pad(v, (0, len(few) - len(v))) for v in (best, sums))
        best[: len(few)] += few
        sums[: len(few)] += low | high << 32
    slots = np.flatnonzero(sums)
    block = pa.array([parts.column("block")[0].as_py()] * len(slots), pa.int64())
    return pa.table({"block": block, "slot": pa.array(slots, pa.int32()), "n_best": best[slots], "count_sum": sums[slots]})


def aligned_tokens(
    docs: DataFrame, ranks: bytes, pieces: bytes, id_col: str = "doc_id", text_col: str = "text", digests: bool = False
) -> DataFrame:
    """Align the tokens of a byte-level BPE rank file (A) with those of a SentencePiece model (B).

    Returns one row per row of ``docs``: the id, ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links`` (pairs of tokens that share bytes), ``n_best`` (links whose pair of ids no
    other with the same A id exceeds in documents), ``count_sum`` (over all links, the
    number of documents that have the pair) and ``groups``: ids as in ``a1,a2|b1;a3|b2,b3``,
    or with ``digests`` the SHA-256 of that text.

    A's text begins with a space, as B adds one.  Null and empty texts have no tokens, nor
    do texts of which B's tokens don't give back every byte: their counts are 0 and
    ``groups`` is empty.  Repeated rows and null ids are documents like any other.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((ranks, pieces))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"block long, slot int, id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, groups string, part int, pages array<binary>, postings binary"
    table = written(texts.mapInArrow(_runs_of_blocks(shared, digests), schema), "alignment-runs")
    rows, runs = table.where("part is null"), table.where("part is not null").select("block", *RUN)

    blocks = waiting = runs.select("block").distinct().count()
    counts = runs.select("part", "block", "pages")
    while True:  # each turn leaves a thirty-second of the runs
        waiting = -(-waiting // MERGED_TOGETHER)
        together = counts.groupBy("part", F.pmod(F.xxhash64("block"), F.lit(max(1, waiting))))
        counts = written(together.applyInArrow(lambda t: _merged(t), "part int, block long, pages array<binary>"), "alignment-counts")
        if waiting <= 1:
            break

    second = sentencepiece.SentencePieceProcessor(model_proto=pieces).vocab_size()
    shares = max(1, -(-blocks // BLOCKS_TOGETHER))
    share = F.pmod(F.xxhash64("block"), F.lit(shares)).alias("share")
    all_shares = F.explode(F.expr(f"sequence(0L, {shares - 1}L)")).alias("share")
    spread = counts.select("part", "pages", F.lit(second).alias("second"), all_shares)
    sums = runs.select("*", share).groupBy("part", "share").cogroup(spread.groupBy("part", "share"))
    sums = sums.applyInArrow(_sums_of_blocks, "block long, best binary, sums binary")
    sums = sums.groupBy("block").applyInArrow(_sums_of_documents, "block long, slot int, n_best long, count_sum long")
    joined = rows.join(sums, ["block", "slot"], "left").fillna(0, ["n_best", "count_sum"])
    return joined.select(F.col("id").alias(id_col), *COUNTS, "n_best", "count_sum", "groups")
