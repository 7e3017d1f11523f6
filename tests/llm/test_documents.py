"""Operators on documents against brute force over small tables built here."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidyledger.llm import work
from tidyledger.llm.decontamination import Search, find_leaks, nearest
from tidyledger.llm.language import fit, identify
from tidyledger.llm.near_duplicates import _links_within, _signatures, near_duplicates
from tidyledger.llm.personal_data import masked, personal_data_report
from tidyledger.llm.repeated_passages import remove_repeated
from tidyledger.llm.sharding import balanced_shards, propagate

SCHEMA = "doc_id long, text string, node int, row int, spans string"


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, 2, "x") for i, t in rows], SCHEMA)


def texts(seed, n):
    """Random texts with copies, changed copies, nulls and repeated rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(300)]
    rows = []
    for i in range(n):
        own = rng.choices(words, k=rng.choice([1, 3, 4, 60, 200]))
        if rows and rng.random() < 0.5:
            own = (rng.choice(rows)[1] or "x").split()
            for _ in range(rng.randint(0, 4)):
                own[rng.randrange(len(own))] = rng.choice(words)
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(own)))
    return [*rows, (n, None), (n + 1, ""), (n + 2, " \n"), rows[3]]


def similar_groups(rows, width, percent):
    sets = {}
    for i, text in rows:
        own = (text or "").lower().split()
        sets[i] = {tuple(own[j : j + width]) for j in range(max(1, len(own) - width + 1))} if own else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_match_all_pairs(spark):
    rows = texts(1, 150)
    found = near_duplicates(table(spark, rows), width=4).collect()
    expected = similar_groups(rows, 4, 80)
    assert len(found) == len(rows)
    assert all(tuple(r)[1:] == expected[r.doc_id] for r in found)
    assert any(not r.kept for r in found)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(table(spark, [])).collect() == []


def test_near_duplicates_hold_little_memory_in_a_task():
    # Made-up texts of 3 MB in all, in one batch as Spark sends it and in one cluster of candidates.
    texts = [" ".join(f"w{(i * 7 + j) % 9973}" for j in range(100)) for i in range(6000)]
    batch = pa.record_batch({"id": pa.array(range(len(texts))), "text": pa.array(texts)})
    tile = pa.table({"text": texts, "node": pa.array([b""] * len(texts))})
    for step in (lambda: [None for _ in _signatures(5)([batch])], lambda: _links_within(5, 80)(tile)):
        tracemalloc.start()
        step()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 60 << 20


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in work.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def without_repeats(rows, length):
    seen = Counter()
    for _, text in rows:
        raw = (text or "").encode()
        seen.update(raw[p : p + length] for p in range(len(raw) - length + 1))
    out = []
    for i, text in rows:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for p in range(len(raw) - length + 1):
            if seen[raw[p : p + length]] > 1:
                gone[p : p + length] = [True] * length
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((i, len(raw), bytes(b for b, g in zip(raw, gone) if not g), sum(gone), runs))
    return sorted(out)


@pytest.mark.parametrize("length", [20, 50])
def test_repeated_passages_match_all_substrings(spark, length):
    rng = random.Random(length)
    blocks = ["".join(rng.choices("abc dé", k=90)) for _ in range(5)]
    rows = []
    for i in range(60):
        parts = [rng.choice([*blocks, rng.choice(blocks)[rng.randint(0, 60) :], "a" * rng.randint(0, 60), str(rng.random())])]
        rows.append((i, "".join(parts * rng.randint(0, 2) + rng.choices(blocks, k=rng.randint(0, 2)))))
    rows += [rows[5], (90, None), (91, ""), (92, "xy" * 60)]
    found = remove_repeated(table(spark, rows), length=length).collect()
    assert sorted((r.doc_id, r.n_bytes, bytes(r.kept_bytes), r.n_removed, r.n_spans) for r in found) == without_repeats(rows, length)


def test_passages_that_differ_only_in_the_middle_are_not_repeated(spark):
    rng = random.Random(10)
    rows = []
    for _ in range(20):
        text = "".join(rng.choices("abcdefgh", k=70))
        for middle in "xy":
            own = text[:34] + middle + text[35:]
            rows += [own, "." + own[1:], own[:-1] + "."]
    found = remove_repeated(table(spark, enumerate(rows)), length=70).collect()
    assert len(found) == 120 and sum(r.n_removed for r in found) == 0


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(i, "same" if i % 3 == 0 else f"pair {i // 2}" if i % 5 else None) for i in range(403)] + [(1, "again")]
    found = balanced_shards(table(spark, rows), shards=8).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [50] * 4 + [51] * 4
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    pairs = defaultdict(set)
    for r in found:
        if r.size > 6:
            pairs[r.text_crc32].add(r.shard)
    assert sum(len(s) > 1 for s in pairs.values()) <= 8


def test_a_frequent_text_fills_a_shard_before_it_opens_the_next(spark):
    shares = {"third": 267, "tenth": 80, "twelfth": 66, "fortieth": 20}
    rows = [text for text, n in shares.items() for _ in range(n)]
    rows += [f"single {i}" for i in range(800 - len(rows))]
    found = balanced_shards(table(spark, enumerate(rows)), shards=8).collect()
    held = defaultdict(set)
    for r in found:
        held[rows[r.doc_id]].add(r.shard)
    assert {text: len(held[text]) for text in shares} == {"third": 3, "tenth": 1, "twelfth": 1, "fortieth": 1}
    assert set(Counter(r.shard for r in found).values()) == {100}


def test_each_round_cuts_fewer_links_and_keeps_shards_within_their_room(spark):
    rng = random.Random(3)
    started = Counter((unit, rng.randrange(8)) for unit in range(3000) for _ in range(rng.choice([2, 2, 3, 9])))
    pieces = spark.createDataFrame([(u, s, s, n) for (u, s), n in started.items()], "unit long, start int, shard int, n long")
    rows = sum(started.values())

    def cut(df):
        held = defaultdict(Counter)
        for r in df.collect():
            held[r.unit][r.shard] += r.n
        return sum(c.total() ** 2 - sum(n * n for n in c.values()) for c in held.values()) // 2

    sizes = Counter()
    for (_, s), n in started.items():
        sizes[s] += n
    room = [rows // 8 + 50 - sizes[s] for s in range(8)]
    links = [cut(pieces)]
    for turn in range(6):
        pieces, moved = propagate(pieces.select("unit", "start", "shard", "n"), room, turn)
        links.append(cut(pieces))
        assert links[-1] < links[-2] or not moved
    assert links[-1] < links[0] / 50
    assert min(room) > -0.03 * rows / 8
    sizes = {r.shard: r.n for r in pieces.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    assert room == [rows // 8 + 50 - sizes[s] for s in range(8)]


def test_shards_report_sizes_and_checksums_of_whole_texts(spark):
    rows = [(1, "é" * 5000), (2, None), (3, ""), (None, "a b"), (None, "a b")]
    found = Counter((r.doc_id, r.size, r.text_crc32) for r in balanced_shards(table(spark, rows)).collect())
    assert found == Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)


def test_shards_of_few_and_no_rows(spark):
    assert balanced_shards(table(spark, [])).collect() == []
    assert sorted(r.shard for r in balanced_shards(table(spark, [(1, "a"), (2, "a"), (None, None)])).collect()) == [0, 1, 2]


def test_nearest_part_matches_the_distance_matrix():
    rng = random.Random(5)
    for _ in range(200):
        pattern, text = ("".join(rng.choices("abc", k=rng.randint(low, 14))) for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, p in enumerate(pattern, 1):
            new = [i]
            for j, t in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (p != t)))
            row = new
        assert nearest(pattern, text) == (min(row), row.index(min(row)))


def cost_matrix(item, text):
    """The least edits, and ends inside a word, of any part of the text, by plain dynamic programming."""
    cut = [0 < j < len(text) and text[j - 1].isalnum() and text[j].isalnum() for j in range(len(text) + 1)]
    row = [int(c) for c in cut]
    for i, p in enumerate(item, 1):
        new = [row[0] + 1]
        for j, t in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (p != t)))
        row = new
    return min(cost + c for cost, c in zip(row, cut))


def test_leaks_of_any_length_match_the_distance_matrix():
    """Invented words with random edits, also where the copy is glued to its surroundings."""
    rng = random.Random(12)
    found = Counter()
    for _ in range(600):
        words = ["".join(rng.choices("abcdefg", k=rng.randint(1, 8))) for _ in range(30)]
        item = " ".join(rng.sample(words, rng.randint(1, 12)))
        copy = list(item)
        for _ in range(rng.randint(0, len(item) // 12 + 1)):
            at = rng.randrange(len(copy) + 1)
            copy[at : at + rng.randint(0, 1)] = rng.choice(["", "x", " "])
        text = " ".join(rng.choices(words, k=8)) + rng.choice([" ", "", "q"]) + "".join(copy) + rng.choice([" ", "q"]) + " ".join(words[:5])
        expected = cost_matrix(item, text) <= len(item) // 16
        assert bool(Search([(1, item)], chars_per_edit=16).leaks(text)) == expected, (item, text)
        found[expected, len(item) >= 48] += 1
    assert len(found) == 4 and min(found.values()) > 20


def test_leaks_are_found_with_edits_and_clean_texts_left_alone(spark):
    item = "Which of the following planets has the largest number of known moons in the solar system?"
    changed = item.upper().replace("LARGEST", "BIGGEST").replace(" ", "\n", 3)
    rows = [(1, f"Intro. {item} Answer."), (2, f"x {changed}"), (3, "Which of the following is a planet?"), (4, None), (5, "")]
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    found = {r.doc_id: r.leaks for r in find_leaks(table(spark, rows), items).collect()}
    assert [(x.item_id, x.distance, x.start, x.end) for x in found[1]] == [(7, 0, 7, 7 + len(item))]
    assert [(x.item_id, x.distance) for x in found[2]] == [(7, 3)]
    assert found[3] == found[4] == found[5] == []
    assert all(r.leaks == [] for r in find_leaks(table(spark, rows), items.limit(0)).collect())


def test_a_leak_is_found_where_its_item_repeats_a_piece():
    rng = random.Random(9)
    item = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=96))
    item = item[:27] + item[13:27] + item[41:]
    changed = item[:5] + "#" + item[6:20] + "#" + item[21:]
    found = Search([(7, item)], chars_per_edit=16).leaks("0" * 50 + changed + "0" * 50)
    assert found == [{"item_id": 7, "distance": 2, "start": 50, "end": 146}]


def test_short_items_are_found_as_whole_words(spark):
    rows = [(1, "Q: Who wrote\nHamlet? A: He did."), (2, "Who wrote Hamlets"), (3, "who wrote hamlet"), (4, "? 東京は首都です")]
    items = [(1, "Who wrote Hamlet"), (2, "?"), (3, "首都"), (4, "rote ham"), (5, "wrote Hamlet")]
    found = find_leaks(table(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    leaks = {r.doc_id: [tuple(x) for x in r.leaks] for r in found}
    # From 16 characters on, an item has an edit to spend, here on the word that goes on.
    assert leaks == {1: [(1, 0, 3, 19), (5, 0, 7, 19)], 2: [(1, 0, 0, 16)], 3: [(1, 0, 0, 16), (5, 0, 4, 16)], 4: [(3, 0, 5, 7)]}


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(6)
    common = {"xx": "the of and to in is was for".split(), "yy": "der die und ist von nicht mit".split(), "zz": "que de la el los por una".split()}
    rows = [(name, " ".join(rng.choices(own, k=12))) for name, own in common.items() for _ in range(80)]
    rng.shuffle(rows)
    labelled = spark.createDataFrame([*rows[:150], (None, "x"), ("xx", None)], "lang string, text string")
    held = spark.createDataFrame([*rows[150:], ("und", None), ("und", "12 !?"), ("und", "")], "lang string, text string")
    found = identify(held, fit(labelled)).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= len(found) - 1
    assert all(r.lang_score == 0 and r.lang_ambiguous for r in found if r.lang == "und")
    assert {r.lang_pred for r in identify(held, fit(labelled.limit(0))).collect()} == {"und"}
    assert {r.lang_pred for r in identify(held, fit(labelled.where("lang = 'xx'"))).collect()} == {"xx", "und"}


EXPRESSIONS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data_matches_plain_expressions(spark):
    # Made-up fragments that join into valid and nearly valid identifiers.
    parts = ["a", "b.c", "@", "x@y.z", "1.2.3.4", ".", "5", "4444 4444-4444 4448", "4111111111111111", " ", "-", "+1", "(2) 3", "é", "😀", "_", "999.1.1.1", "\n"]
    rng = random.Random(7)
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 30)))) for i in range(400)] + [(900, None), (3, "a@b.org")]
    expected = defaultdict(list)
    for i, text in rows:
        kinds = {k: [m for m in re.finditer(e, text or "") if valid(k, m[0])] for k, e in EXPRESSIONS.items()}
        listed = ",".join(f"{k}:{m.start()}:{m.end()}" for k, found in kinds.items() for m in found)
        expected[i].append((*map(len, kinds.values()), hashlib.sha256(listed.encode()).hexdigest()))
    for r in personal_data_report(table(spark, rows)).collect():
        assert tuple(r)[1:6] in expected[r.doc_id]


def test_context_reveals_identifiers_and_masks_them(spark):
    # Made-up addresses after one word, and member numbers that only this word gives away.
    rows = [(i, f"hello contact: user{i}@mail.example and more") for i in range(20)]
    rows += [(50, "please contact: 7781-204-55 today"), (51, "in 2019-2020 we met"), (52, None)]
    found = {r.doc_id: r.text for r in masked(table(spark, rows)).collect()}
    assert found[3] == "hello contact: [EMAIL] and more"
    assert found[50] == "please contact: [ID] today"
    assert found[51] == rows[21][1] and found[52] is None


def test_identifiers_found_by_one_word_reveal_another_word(spark):
    # Made-up addresses and member numbers; no address ever follows the word "account".
    rows = [(i, f"contact: user{i}@mail.example") for i in range(40)]
    rows += [(100 + i, f"contact: 7781-204-{i} or account 7781-204-{i}") for i in range(10, 20)]
    rows += [(200, "her account 5520-118-77 is new")]
    found = {r.doc_id: r.text for r in masked(table(spark, rows)).collect()}
    assert found[110] == "contact: [ID] or account [ID]"
    assert found[200] == "her account [ID] is new"


def test_very_long_runs_take_linear_time(spark):
    rows = [(1, "a" * 300_000), (2, "1" * 300_000), (3, "a.b" * 100_000 + "@")]
    assert [r.spans for r in personal_data_report(table(spark, rows)).collect()] == [""] * 3
    assert near_duplicates(table(spark, rows)).where(F.col("kept")).count() == 3


def test_text_with_very_many_addresses(spark):
    """Time grows with the number of matches, not its square; the addresses are made up."""
    text = " ".join(f"ü 10.{i // 65536}.{i // 256 % 256}.{i % 256}" for i in range(30_000))
    docs = table(spark, [(1, text)])
    (row,) = personal_data_report(docs).collect()
    assert row.n_ip == 30_000
    assert masked(docs).first().text == " ".join(["ü [IP]"] * 30_000)


def test_passages_repeated_thousands_of_times_in_one_text(spark):
    """The text is made up; its repeats overlap, and only the first and last bytes occur once."""
    text = "begin" + "the same line again and again\n" * 20_000 + "end"
    (row,) = remove_repeated(table(spark, [(1, text)])).collect()
    assert (bytes(row.kept_bytes), row.n_spans) == (b"beginend", 1)


def test_a_language_of_few_repeated_texts_is_learned(spark):
    texts = {"en": "the weather is nice and we walk", "de": "das Wetter ist gut und wir gehen", "es": "el tiempo es bueno y caminamos"}
    rows = spark.range(3000).selectExpr("explode(array('en', 'de', 'es')) as lang")
    rows = rows.withColumn("text", F.create_map(*(F.lit(x) for pair in texts.items() for x in pair))[F.col("lang")])
    assert fit(rows, per_language=50).languages == sorted(texts)
