"""Stages of the corpus pipeline on small tables built here."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline
from tidyledger.llm.byte_pairs import decode, load_vocabulary
from tidyledger.llm.jobs import vocabulary_path

SCHEMA = "doc_id long, text string, lang string"


def test_the_language_stage_drops_foreign_texts_and_names_the_others(spark):
    rng = random.Random(8)
    common = {
        "en": "the of and to in is was for with that this from have which their".split(),
        "de": "der die und ist von nicht mit das ein auf werden auch nach wird".split(),
        "es": "que de la el los por una con para las del como pero sus este".split(),
    }
    rows = [(i, " ".join(rng.choices(common[name], k=30)), name) for i, name in enumerate([*common] * 40)]
    rows += [(200, " ".join(rng.choices(common["de"], k=30)), None), (201, "12 !?", "en"), (202, None, "en"), (203, "No.", None)]
    foreign = "Это русский текст, который никто не учил, и он не должен остаться."
    docs = spark.createDataFrame([*rows, (204, foreign, None), (205, "Это не то", None)], SCHEMA)
    found = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert {i: found[i] for i in range(120)} == {i: name for i, _, name in rows[:120]}
    assert found[200] == "de" and found[203] is not None
    assert found.keys() == {*range(120), 200, 203}
    unnamed = docs.selectExpr("doc_id", "text", "cast(null as string) as lang")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, unnamed, "").collect()} == {*range(120), 200, 203, 204, 205}


def test_one_row_stays_of_each_group_whatever_its_id(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(1, one), (2, one), (2, two), (None, three), (None, three), (None, one), (5, two + " end"), (6, "d"), (6, "d")]
    docs = spark.createDataFrame([(i, text, "en") for i, text in rows], SCHEMA)
    found = [(r.doc_id, r.text) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert sorted(found, key=str) == sorted([(1, one), (2, two), (None, three), (6, "d")], key=str)


def test_benchmark_and_personal_data_stages_keep_all_columns(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    item = "Which planet of the solar system has the largest number of known moons?"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    # The address and the texts are made up for this test.
    rows = [(1, f"Quiz: {item} Saturn.", "a", 0.5), (2, "Write to ann@example.org today.", "b", None), (3, None, None, 1.0), (3, None, None, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaks string, lang_fit double")
    clean = corpus_pipeline.without_benchmarks(spark, docs, folder)
    assert clean.schema == docs.schema
    assert sorted(map(tuple, clean.collect()), key=str) == rows[1:]
    masked = corpus_pipeline.without_personal_data(spark, clean, folder)
    found = {r.doc_id: r for r in masked.collect()}
    assert masked.columns == docs.columns and masked.count() == 3
    assert "ann@example.org" not in found[2].text and found[2].text.startswith("Write to ") and found[2].text.endswith(" today.")
    assert (found[2].leaks, found[3].text, found[3].lang_fit) == ("b", None, 1.0)


@pytest.mark.parametrize("empty", [False, True])
def test_run_applies_every_stage(spark, empty):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    item = "Which planet of the solar system has the largest number of known moons?"
    words = "the of and to in is was for with that this from have which their".split()
    rng = random.Random(2)
    plain = {i: " ".join(rng.choices(words, k=40)) for i in range(20)}
    # Invented documents: copies, a benchmark item, an address, no text.
    rows = [*plain.items(), (30, plain[3]), (31, plain[4] + " end"), (32, f"{plain[5][::-1]} {item}"), (33, "write to ann@example.org for that"), (34, None)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or ""), "x") for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int, lang_pred string")
    (docs.limit(0) if empty else docs).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "lang", "source", "n_tokens", "token_ids"]
    texts = {r.doc_id: bytes(r.decoded).decode() for r in decode(found, load_vocabulary(vocabulary_path())).collect()}
    if empty:
        assert texts == {}
        return
    assert texts.keys() == {*range(20), 33}
    assert all(texts[i] == plain[i] for i in range(20))
    assert "ann@example.org" not in texts[33]
