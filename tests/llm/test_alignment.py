"""Token alignment against plain loops over the tokenizers' own output; the texts are made up."""

import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tidyledger.llm.alignment import aligned_tokens, from_page, in_pages, merge_runs
from tidyledger.llm.byte_pairs import load_vocabulary


def folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_values():
    """The bytes behind the characters in which the JSON vocabulary writes its tokens."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def plain_alignment(texts):
    first = Tokenizer.from_file(folder("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=folder("piece_bpe_32k.model"))
    values, found, held = byte_values(), [], Counter()
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        sides = [[(i, bytes(values[c] for c in first.id_to_token(i))) for i in a], []]
        for i in b:
            piece = second.id_to_piece(i)
            sides[1].append((i, bytes([int(piece[3:-1], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        if any(b"".join(t for _, t in side) != (" " + (text or "")).encode() for side in sides):
            sides = [[], []]
        spans = []
        for side in sides:
            end, own = 0, []
            for i, token in side:
                own.append((i, end, end + len(token)))
                end += len(token)
            spans.append(own)
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ";".join(
            "|".join(",".join(str(i) for i, s, e in side if low <= s < high) for side in spans) for low, high in zip([0, *cuts], cuts)
        )
        held.update(set(links))
        found.append((len(spans[0]), len(spans[1]), len(cuts), links, groups))
    best = {}
    for (i, _), n in held.items():
        best[i] = max(n, best.get(i, 0))
    return [
        (k, a, b, g, len(ls), sum(held[x] == best[x[0]] for x in ls), sum(held[x] for x in ls), text)
        for k, (a, b, g, ls, text) in enumerate(found)
    ]


TEXTS = [
    "Hello world, hello tokenizers!", "Hello world, hello tokenizers!", " leading and  double  blanks ", "naïve café 東京 🙂 ﬁn",
    "", None, "▁ is lost by one side", "tab\tline\nend\r\n", "<|endoftext|> <s> <0x0A>", "unbelievably uncharacteristic", "\x00", " ", "a",
    "hello " * 30,
]


def test_equals_plain_loops(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(5)
    vocabularies = [load_vocabulary(folder(n)) for n in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    got = aligned_tokens(docs.selectExpr("*", "'x' as n_a", "1 as block"), *vocabularies)
    assert sorted(map(tuple, got.collect())) == plain_alignment(TEXTS)
    assert aligned_tokens(docs.limit(0), *vocabularies).collect() == []


def test_very_long_blanks(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 300_000 + "b" * 100_000)], "doc_id long, text string")
    vocabularies = [load_vocabulary(folder(n)) for n in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    (row,) = aligned_tokens(docs, *vocabularies, digests=True).collect()
    assert row.n_links >= max(row.n_a, row.n_b) > 0 and len(row.groups) == 64


def test_merging_adds_up_equal_pairs():
    rng = np.random.default_rng(3)
    runs = [np.unique(rng.integers(0, 400_000, n), return_counts=True) for n in (300_000, 1, 90_000, 200_000)]
    runs[0][1][0] += 1 << 40
    pairs, counts = map(np.concatenate, zip(*map(from_page, merge_runs([in_pages(*run) for run in runs] + [[]]))))
    want = np.zeros(400_000, np.int64)
    for own, n in runs:
        want[own] += n
    assert (pairs == np.flatnonzero(want)).all() and (counts == want[want > 0]).all()
