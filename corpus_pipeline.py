"""From raw documents to token ids: the stages of preparing a training corpus.

Each stage takes ``(spark, docs, folder)`` and returns what the next one works on.
``run`` writes the result of every stage before the next begins, so a lost executor
costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyledger.llm.byte_pairs import encode, load_vocabulary
from tidyledger.llm.decontamination import find_leaks
from tidyledger.llm.jobs import read_table, vocabulary_path
from tidyledger.llm.language import LEAST_FIT, fit, identify
from tidyledger.llm.near_duplicates import near_duplicates
from tidyledger.llm.personal_data import masked
from tidyledger.llm.work import sent_if_small, written


def _set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with other names for all columns but those ``used``, so that none has the name of a column that a stage adds."""
    return docs.withColumnsRenamed({c: f"doc_{c}" for c in docs.columns if c not in used})


def _restored(found: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The rows of ``found`` with the columns of ``docs``, where ``_set_aside`` renamed them."""
    return found.select(*[F.col(f"`{c}`" if c in used else f"`doc_{c}`").alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in none of the languages that ``lang`` names, and fill in ``lang`` where it is null.

    Texts that are null or have no letter go too.  Where no document has a language, there
    is nothing to learn from, and all texts with letters stay.
    """
    model = fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(_set_aside(docs, "text", "lang"), model).where(F.col("lang_fit") >= LEAST_FIT)
    return _restored(found.withColumn("lang", F.coalesce("lang", "lang_pred")), docs, "text", "lang")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id.

    What goes is decided by row, so rows that share an id or have none are judged by their
    own texts.  Texts without words are not duplicates, and all stay.
    """
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.monotonically_increasing_id().alias("row"))
    keyed = written(docs.withColumn("__key", key), "corpus-keyed")
    groups = near_duplicates(keyed, id_col="__key", width=5, percent=80)
    gone = sent_if_small(written(groups.where("not kept").select("__key.row"), "corpus-gone"))
    return keyed.join(gone, keyed["__key.row"] == gone.row, "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    found = find_leaks(_set_aside(docs, "text"), read_table(spark, folder, "benchmark"))
    return _restored(found.where(F.size("leaks") == 0), docs, "text")


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of personal data in its place in the texts, and bring ``n_chars`` up to date where there is one."""
    clean = masked(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document."""
    texts = docs.select("doc_id", "lang", "source", "text")
    tokens = encode(texts, load_vocabulary(vocabulary_path()))
    return tokens.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark items", without_benchmarks),
    ("personal data", without_personal_data),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
