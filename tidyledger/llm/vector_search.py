"""Exact top-k search of sparse or dense vectors by inner product.

Queries go out in blocks of bounded size, and every task passes a block over the candidates
that it reads.  There, term by term, the weights of the queries that have the term are
scattered, multiplied with the term's postings, into a dense array of scores.  Partition
selection keeps each query's best candidates of the task, and a last step merges the tasks.
Candidates are never shuffled for a block; only the best ones of each task are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.llm.work import written
from tidyledger.session import new_work_path

# Components in one block of queries, 16 MB as integers; a longer vector is a block of its own.
BLOCK_VALUES = 1 << 21
# Queries scored at a time; their scores for one batch of candidates should fit in the processor's cache.
AT_ONCE = 32
# Less than any score.
ABSENT = np.iinfo(np.int64).min + 1


def quantized(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """Integer vectors ``(id, vector)`` with components floor(scale * x), x as a double.

    Null vectors and vectors with a null, NaN or infinite component are left out.
    """
    finite = F.forall(
        "raw", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("raw"))
        .where(F.col("id").isNotNull() & F.col("raw").isNotNull() & finite)
        .select("id", F.transform("raw", lambda x: F.floor(x * scale).cast("long")).alias("vector"))
    )


def _matrix(rows: pa.ListArray) -> np.ndarray:
    """Weights with a row for each term and a column for each vector; shorter vectors end in zeros."""
    counts = np.diff(rows.offsets.to_numpy())
    out = np.zeros((max(counts, default=0), len(rows)), np.int64)
    owner = np.repeat(np.arange(len(rows)), counts)
    out[np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts), owner] = rows.flatten().to_numpy()
    return out


class Best:
    """The ``k`` best candidates of each query among those seen so far."""

    def __init__(self, queries: np.ndarray, k: int):
        self.queries, self.k = queries, k
        self.scores = np.full((len(queries), k), ABSENT)
        self.ids = np.zeros((len(queries), k), np.int64)

    def add(self, first: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in candidates, in the order of their ids, with their scores for the queries from ``first`` on."""
        scores[self.queries[first : first + len(scores), None] == ids] = ABSENT
        least = self.scores[first : first + len(scores), -1]
        for at in np.flatnonzero(scores.max(1) >= least).tolist():
            row, query = scores[at], first + at
            if len(row) > self.k:
                limit = max(np.partition(row, len(row) - self.k)[len(row) - self.k], least[at])
                above = np.flatnonzero(row > limit)
                picked = np.concatenate([above, np.flatnonzero(row == limit)[: self.k]])
            else:
                picked = np.arange(len(row))
            merged = np.concatenate([self.scores[query], row[picked]])
            owners = np.concatenate([self.ids[query], ids[picked]])
            order = np.lexsort((owners, -merged))[: self.k]
            self.scores[query], self.ids[query] = merged[order], owners[order]

    def table(self) -> pa.RecordBatch:
        found = self.scores > ABSENT
        columns = np.repeat(self.queries, found.sum(1)), self.ids[found], self.scores[found]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def _best_of_task(shared, k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        wanted = _matrix(queries.column("vector"))
        best = Best(queries.column("id").to_numpy(), k)
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = batch.sort_by("id")
            ids, postings = batch.column("id").to_numpy(), _matrix(batch.column("vector"))
            for start in range(0, queries.num_rows, AT_ONCE):
                part = wanted[:, start : start + AT_ONCE]
                scores = np.zeros((part.shape[1], len(ids)), np.int64)
                for weights, list_ in zip(part, postings):
                    having = np.flatnonzero(weights)
                    scores[having] += weights[having, None] * list_
                best.add(start, scores, ids)
        yield best.table()

    return run


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` candidates of highest inner product: ``(query_id, rank, vec_id, score)``.

    Both inputs are ``(id, vector)`` with integer vectors; a missing component counts as
    zero.  Ties go to the smaller id, ``rank`` starts at 1, and a candidate with the
    query's own id is left out.  A query with fewer candidates gets all of them, and none
    without any.  Repeated identical rows count once.  Scores are exact within 64 bits.
    """
    spark = queries.sparkSession
    queries, candidates = written(queries.distinct(), "queries"), written(candidates.distinct(), "candidates")
    blocks = (queries.agg(F.sum(F.size("vector") + 1)).first()[0] or 0) // BLOCK_VALUES + 1
    path, schema = new_work_path(spark, "best-of-tasks"), "query_id long, vec_id long, score long"
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        own = pa.RecordBatch.from_arrays([pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in own.columns], own.column_names)
        shared = spark.sparkContext.broadcast(own)
        candidates.mapInArrow(_best_of_task(shared, k), schema).write.mode("append").parquet(path)
        shared.unpersist()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = spark.read.schema(schema).parquet(path).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
