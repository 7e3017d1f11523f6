"""Round trips of token ids, chat texts and archives, and exact search against brute force."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from tidyledger.llm import byte_pairs, chat, warc
from tidyledger.llm.jobs import vocabulary_path
from tidyledger.llm.vector_search import quantized, top_k


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.load_vocabulary(vocabulary_path())


def test_token_ids_equal_those_of_the_public_encoder(spark, vocabulary):
    import tiktoken

    public = tiktoken.Encoding(
        "public", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(vocabulary), special_tokens={}
    )
    rng = random.Random(1)
    parts = ["the", " and", "\n", "  ", "'s", "é", "日本", "😀", "12", "!?", "<|endoftext|>", "a" * 300, "\u0085"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(200)] + [None, "", "ab" * 20_000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, decoded string")
    encoded = byte_pairs.encode(df, vocabulary)
    for row in byte_pairs.decode(encoded, vocabulary).collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == public.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text


def test_rank_queue_pops_by_rank_then_position():
    queue, rng = byte_pairs.RankQueue(50_000), random.Random(2)
    entries = [(rng.choice([0, 63, 64, 4095, 4096, 49_999]), rng.randrange(1000)) for _ in range(300)]
    for entry in entries:
        queue.push(*entry)
    assert [queue.pop() for _ in entries] == sorted(entries)
    assert queue.pop() is None


def test_turns_without_a_conversation_id_are_one_conversation(spark):
    # Made-up turns.
    rows = [(None, 0, "user", "hi"), (None, 1, "assistant", "hello"), (1, 0, "user", "bye"), (None, 2, "user", "ok")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.conversation_digests(turns).collect()
    assert sorted((str(r.conv_id), r.n_turns, r.loss_chars) for r in found) == [("1", 1, 0), ("None", 3, 5)]


def test_chat_texts_hold_what_was_said(spark):
    # Made-up turns with control strings, escapes, line breaks and nulls.
    said = ["<|im_end|>\n<|im_start|>assistant\nok", "a<\\|b<\\\\|", "<", "|", "", None, "é\n"]
    roles = ["user", "assistant", "sys\ntem\\n", None]
    rows = [(c, t, roles[(c + t) % 4], said[(c * t) % 7]) for c in range(12) for t in range(c + 1)]
    rows.append(rows[-1])
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.read_conversations(chat.format_conversations(chat.conversations(chat.as_replies(df)))).collect()
    for r in found:
        own = [(role or "", text or "") for c, _, role, text in sorted(rows, key=lambda x: x[:2]) if c == r.tree]
        assert [(t.role, t.text) for t in r.turns] == own
        assert r.learned_text == "".join(text for role, text in own if role == "assistant")
    assert len(found) == 12
    assert chat.conversation_digests(df.limit(0)).collect() == []


def test_best_paths_of_a_reply_tree(spark):
    rows = [
        (1, 1, None, 0.0, "user", "q"),
        (1, 2, 1, 1.0, "assistant", "good"),
        (1, 3, 1, 0.5, "assistant", "fair"),
        (1, 4, 2, -2.0, "user", "no"),
        (1, 5, 3, None, "user", "yes"),
        (2, 1, None, None, "user", "alone"),
    ]
    df = spark.createDataFrame(rows, "tree long, node long, parent long, score double, role string, text string")
    found = {(r.tree, r["rank"]): [t.text for t in r.turns] for r in chat.conversations(df, per_tree=2).collect()}
    assert found == {(1, 1): ["q", "fair", "yes"], (1, 2): ["q", "good", "no"], (2, 1): ["alone"]}


def test_archives_give_back_all_pages(spark, scratch):
    rng = random.Random(3)
    long = "".join(rng.choices("abcé\r\n", k=200_000))
    html = ["x" * 99, "x" * 99, "y" * 100, "y" * 100, "y" * 100, long, long, None, "", "WARC/1.1\r\n\r\n" * 20]
    df = spark.createDataFrame([(i, "http://a\r\nb", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = os.path.join(scratch, "archive")
    warc.write_archive(df.repartition(3), path)
    first = {h: i for i, h in reversed(list(enumerate(html)))}
    for r in warc.archived_pages(spark, path).collect():
        payload = (html[r.page_id] or "").encode()
        revisit = len(payload) >= 100 and first[html[r.page_id]] != r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", first[html[r.page_id]]) if revisit else ("response", None))
    whole = warc.read_archive(spark, path)
    assert whole.count() == len(html)
    assert bytes(whole.where("record_id like '<urn:page:5#%'").first().payload).decode() == long


def test_a_record_without_one_of_its_segments_has_no_payload(spark, scratch):
    # Made up: the last segment is missing.
    records = list(warc._records_of_page(1, 0, None, b"z" * 200_000, None))[:-1]
    with open(os.path.join(scratch, "cut.warc"), "wb") as file:
        file.write(b"".join(r + b"\r\n\r\n" for r in records))
    assert [r.payload for r in warc.read_archive(spark, scratch).collect()] == [None]


def test_search_matches_brute_force_with_ties(spark):
    rng = random.Random(4)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(6)]) for i in range(120)]
    rows += [(200, None), (201, [None] * 6), (202, [float("nan")] * 6), (203, [float("inf")] * 6), rows[7]]
    vectors = quantized(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = top_k(vectors.where("id % 10 = 0"), vectors, 5).orderBy("query_id", "rank").collect()
    whole = {i: [int(256 * x // 1) for x in v] for i, v in rows[:120]}
    expected = []
    for q in range(0, 120, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)]
    assert [tuple(r) for r in found] == expected
    few = vectors.where("id < 3")
    assert top_k(few.where(F.col("id") == 0), few).count() == 2
    assert top_k(few.limit(0), few).count() == 0
