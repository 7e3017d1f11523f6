"""Jobs over a folder of corpus tables; each is a function of ``(spark, folder)``.

The folder holds ``documents``, ``pages``, ``benchmark`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyledger.llm.alignment import aligned_tokens
from tidyledger.llm.byte_pairs import load_vocabulary, token_digests
from tidyledger.llm.decontamination import find_leaks
from tidyledger.llm.language import fit, identify
from tidyledger.llm.near_duplicates import near_duplicates
from tidyledger.llm.personal_data import personal_data_report
from tidyledger.llm.repeated_passages import remove_repeated
from tidyledger.llm.sharding import balanced_shards
from tidyledger.llm.similar_sets import similar_sets
from tidyledger.llm.vector_search import quantized, top_k
from tidyledger.llm.warc import archived_pages, write_archive
from tidyledger.session import new_work_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """A vocabulary file in the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which benchmark items, with the number of edits and the place."""
    found = find_leaks(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the texts they decode to."""
    return token_digests(read_table(spark, folder, "documents"), load_vocabulary(vocabulary_path()))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies correspond in each document, with digests of the groups."""
    ranks, pieces = (load_vocabulary(vocabulary_path(name=n)) for n in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    aligned = aligned_tokens(read_table(spark, folder, "documents"), ranks, pieces, digests=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal row counts, equal texts together."""
    return balanced_shards(read_table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in each document."""
    return personal_data_report(read_table(spark, folder, "documents"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are 80 % alike."""
    return near_duplicates(read_table(spark, folder, "documents"), width=4)


def document_similar_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are 90 % alike."""
    return similar_sets(read_table(spark, folder, "documents"))


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur again."""
    cut = remove_repeated(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document; a third of them, by a hash of the id, is kept from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit(docs.where(~held_out))
    found = identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), F.col("lang_ambiguous").alias("ambiguous"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive and return what reading it back finds."""
    path = new_work_path(spark, "page-archive")
    write_archive(read_table(spark, folder, "pages"), path)
    return archived_pages(spark, path)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = quantized(read_table(spark, folder, "embeddings"))
    return top_k(vectors.where("id % 50 = 0"), vectors, 5)
