"""Personal data in texts: fixed patterns, and identifiers that their context gives away.

E-mail and IP addresses, card and phone numbers are found by pattern.  They are also the
seeds of a bootstrap: the words that stand before them are scored by how often they lead
to known personal data, tokens that look like identifiers are scored by the words that
lead to them, and both scores are refined in turn.  Words that nearly always introduce
personal data then reveal identifiers of other shapes.

All steps are column expressions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.llm.work import sent_if_small, written

# The patterns start only where a match can: that keeps them linear on long runs of
# letters or digits.
LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "id"]
# What may be an identifier: a token of 6 to 64 characters.  At least four must be digits.
TOKEN = r"(?<![^\s(\[<\"'=:,;])(?=[A-Za-z._/+@-]*+[0-9])[A-Za-z0-9][A-Za-z0-9._/+@-]{4,62}[A-Za-z0-9](?![A-Za-z0-9._/+@-]*[A-Za-z0-9])"
SPAN = "struct<start:int,end:int,value:string,before:string>"
# Running values over a text's matches are worked out in blocks of so many.
BLOCK = 256


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of an array of numbers, all before it combined, from 0.

    An aggregate copies what it has gathered at every step, so none of them gathers more
    than a number here.
    """

    def combined(values: Column, start: Column, length: Column) -> Column:
        return F.aggregate(F.slice(values, start + 1, length), F.lit(0), combine)

    def by_block(all_: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor(F.size(all_) / BLOCK).cast("int"))
        totals = F.transform(blocks, lambda b: combined(all_, b * BLOCK, F.lit(BLOCK)))
        starts = _once(totals, lambda t: F.transform(blocks, lambda b: combined(t, F.lit(0), b)))
        return _once(starts, lambda s: F.transform(all_, lambda _, i: combine(F.get(s, F.floor(i / BLOCK).cast("int")), combined(all_, i - i % BLOCK, i % BLOCK))))

    return _once(numbers, by_block)


def text_key(text: Column | str) -> Column:
    """A name of 96 bits for a text."""
    return F.concat_ws(":", F.xxhash64(text), F.hash(text))


def _matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``: where they start and end, what they are, and the word before them."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("0"), found.alias("1"))

    def span(pair: Column) -> Column:
        start = pair["before"] + F.char_length(pair["pair"]["0"])
        word = F.regexp_extract(F.lower(F.substring(pair["pair"]["0"], -48, 48)), r"(\S+)\s*$", 1)
        end = start + F.char_length(pair["pair"]["1"])
        return F.struct(start.alias("start"), end.alias("end"), pair["pair"]["1"].alias("value"), word.alias("before"))

    def all_spans(pairs: Column) -> Column:
        before = _running(F.transform(pairs, lambda p: F.char_length(p["0"]) + F.char_length(p["1"])), lambda a, b: a + b)
        return F.transform(F.arrays_zip(pairs.alias("pair"), before.alias("before")), span)

    return F.when(text.rlike(pattern), _once(pairs, all_spans)).otherwise(F.array().cast(f"array<{SPAN}>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the checksum of card numbers."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: d.cast("int"))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def _octets(value: Column) -> Column:
    """Whether all four numbers are at most 255, leading zeros aside."""
    parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
    return F.forall(parts, lambda p: (F.char_length(p) <= 3) & (F.substring(p, 1, 3).cast("int") <= 255))


VALID = {
    "email": lambda v: F.lit(True),
    "ip": _octets,
    "card": _luhn,
    "phone": lambda v: F.char_length(_digits(v)).between(8, 15),
}


def base_spans(text: Column) -> dict[str, Column]:
    """For each fixed kind, the valid spans in ``text``."""

    def valid(kind: str) -> Column:
        return F.filter(_matches(text, PATTERNS[kind]), lambda s: VALID[kind](s["value"]))

    return {kind: valid(kind) for kind in PATTERNS}


def _introductions(seen: DataFrame, words: DataFrame, rounds: int, support: int, surety: float) -> DataFrame:
    """The words that introduce personal data, scored on the graph of words and what follows them.

    ``seen`` has ``before, value, seed`` for each identifier in context; ``words`` has every
    word of the texts as ``before``.  A word's score is the share of its occurrences that
    lead to something trusted; a value is trusted if it is a seed, or as far as the best
    word before it is.  So values that one word reveals can reveal another word in the next
    round.
    """
    graph = seen.where("before <> ''").groupBy("before", "value").agg(F.count("*").alias("n"), F.max("seed").alias("seed"))
    graph = written(graph.withColumn("trust", F.col("seed").cast("double")), "personal-graph")
    # Only words before enough different values can ever count, so no others need a total.
    wanted = graph.groupBy("before").agg(F.count("*").alias("n")).where(F.col("n") >= support).select("before")
    wanted = sent_if_small(written(wanted, "personal-contexts"))
    words = words.join(wanted, "before", "left_semi").groupBy("before").agg(F.count("*").alias("total"))
    words = written(words, "personal-word-counts")
    for turn in range(rounds):
        scored = graph.groupBy("before").agg(
            F.sum(F.col("n") * F.col("trust")).alias("led"), F.count_if(F.col("trust") > surety / 2).alias("values")
        )
        scored = scored.where(F.col("values") >= support).join(words, "before")
        scored = written(scored.select("before", (F.col("led") / F.col("total")).alias("score")), "personal-words")
        if turn == rounds - 1:
            break
        best = graph.join(scored, "before").groupBy("value").agg(F.max("score").alias("best"))
        trust = F.greatest(F.col("seed").cast("double"), F.coalesce("best", F.lit(0.0)))
        graph = graph.join(best, "value", "left").withColumn("trust", trust).drop("best")
        graph = written(graph, "personal-graph")
    return scored.where(F.col("score") >= surety).select("before")


def personal_spans(
    docs: DataFrame, text_col: str = "text", rounds: int = 2, support: int = 5, surety: float = 0.5
) -> DataFrame:
    """The personal data of each distinct text: ``(row, email, ip, card, phone, id)``.

    ``row`` is the ``text_key`` of the text.  Each other column is an array of ``start, end,
    value, before``: code points with the end exclusive, the matched text and the word
    before it.  ``id`` holds the identifiers found by context; they overlap no other span.
    A word counts as an introduction when it leads to at least ``support`` different
    trusted values and does so in a share ``surety`` of all its occurrences.  Null and
    empty texts have no spans.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text")).where("text <> ''")
    spans = base_spans(F.col("text"))
    found = texts.select(
        text_key("text").alias("row"),
        *(c.alias(k) for k, c in spans.items()),
        F.filter(_matches(F.col("text"), TOKEN), lambda s: F.char_length(_digits(s["value"])) >= 4).alias("tokens"),
    )
    found = written(found.where(" or ".join(f"size({k}) > 0" for k in [*PATTERNS, "tokens"])), "personal-spans")
    base = F.concat(*PATTERNS)
    # A token that overlaps a span of a fixed kind is none of its own: no such span that begins
    # before it may reach into it, and none that begins later may begin within it.
    seeds = found.select("row", F.explode(base).alias("s"), F.lit(1).alias("seed"))
    marks = seeds.union(found.select("row", F.explode("tokens"), F.lit(0)))
    text = Window.partitionBy("row").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max(F.when(F.col("seed") == 1, F.col("s.end"))).over(text.orderBy("s.start", "seed"))
    next_ = F.min(F.when(F.col("seed") == 1, F.col("s.start"))).over(text.orderBy(F.desc("s.start"), F.desc("seed")))
    marks = marks.withColumns({"reach": reach, "next": next_})
    free = (F.coalesce("reach", F.lit(0)) <= F.col("s.start")) & (F.col("next").isNull() | (F.col("next") >= F.col("s.end")))
    tokens = written(marks.where((F.col("seed") == 0) & free).select("row", "s", "seed"), "personal-tokens")

    seen = seeds.union(tokens).select("s.before", "s.value", "seed")
    words = texts.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("before"))
    telling = _introductions(seen, words, rounds, support, surety)

    tokens = tokens.withColumn("before", F.col("s.before"))
    ids = tokens.join(telling, "before", "left_semi").groupBy("row").agg(F.sort_array(F.collect_set("s")).alias("id"))
    found = found.drop("tokens").dropDuplicates(["row"])
    return found.join(ids, "row", "left").withColumn("id", F.coalesce("id", F.array().cast(f"array<{SPAN}>")))


def _listed(kinds: list[str]) -> Column:
    """Spans as ``kind:start:end``, by kind and then start, joined by commas."""

    def parts(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(parts, kinds)), ",")


def _with_spans(docs: DataFrame, text_col: str, **options) -> DataFrame:
    """``docs`` with a column ``__spans`` that holds the span arrays of each text."""
    spans = written(personal_spans(docs, text_col, **options), "personal-found")
    spans = sent_if_small(spans.select(F.col("row").alias("__row"), F.struct(*KINDS).alias("__spans")))
    none = F.struct(*(F.array().cast(f"array<{SPAN}>").alias(k) for k in KINDS))
    joined = docs.withColumn("__row", text_key(F.col(text_col).cast("string"))).join(spans, "__row", "left").drop("__row")
    return joined.withColumn("__spans", F.coalesce("__spans", none))


def personal_data_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Per document, the number of valid spans of each fixed kind, their digest, and a list of all spans.

    One row per row of ``docs``; a null or empty text has no spans.
    """
    found = _with_spans(docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")), "text", **options)
    return found.select("doc", "__spans.*").select(
        F.col("doc").alias(id_col),
        *(F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS),
        F.sha2(_listed([*PATTERNS]), 256).alias("base_sha256"),
        _listed(KINDS).alias("spans"),
    )


def masked(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with every span of personal data in the text replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans become one, named for the first.  Texts without any stay as they are.
    """
    found = _with_spans(docs, text_col, **options)
    text = F.col(text_col)

    def masks(kind: str) -> Column:
        mask = F.lit(f"[{kind.upper()}]").alias("mask")
        return F.transform(F.col("__spans")[kind], lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), mask))

    def between(blocks: Column, start: Column, end: Column) -> Column:
        """Code points from ``start`` to ``end``.  Finding a place in a text takes a walk from its start, so it is cut into blocks."""
        size = F.char_length(F.get(blocks, F.lit(0)))
        first = F.floor(start / size).cast("int")
        own = F.slice(blocks, first + 1, F.floor(end / size).cast("int") - first + 1)
        return F.array_join(own, "").substr(start - first * size + 1, end - start)

    def masked_text(blocks: Column, spans: Column) -> Column:
        def part(step: Column) -> Column:
            span, done = step["span"], step["done"]
            return F.when(span["start"] >= done, F.concat(between(blocks, done, span["start"]), span["mask"])).otherwise("")

        done = _running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        return F.array_join(F.transform(F.arrays_zip(spans.alias("span"), done.alias("done")), part), "")

    # One more span, without a mask, brings the rest of the text.
    end = F.struct(F.char_length(text).alias("start"), F.char_length(text).alias("end"), F.lit("").alias("mask"))
    spans = F.array_append(F.array_sort(F.concat(*map(masks, KINDS))), end)
    size = F.greatest(F.lit(1), F.ceil(F.sqrt(F.char_length(text)))).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.char_length(text) / size).cast("int")), lambda i: text.substr(i * size + 1, size))
    new = _once(blocks, lambda b: _once(spans, lambda s: masked_text(b, s)))
    any_ = F.greatest(*(F.size(F.col("__spans")[k]) for k in KINDS)) > 0
    return found.withColumn(text_col, F.when(any_, new).otherwise(text)).select(docs.columns)
