"""Language identification by error-correcting output codes.

Each language has a codeword of bits, and one binary classifier per bit tells, from the
three-byte grams of a text, whether the bit is set.  Decoding sums the loss of all bits
against each codeword: the one with the least loss names the language, and a small lead
over the next one marks the text as ambiguous.  A text in none of the languages has some
nearest codeword too, but its bits speak for it far less clearly than those of a text in
that language do.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.llm.arrow_text import joined_bytes, portions
from tidyledger.llm.shingles import constants

GRAM_BITS = 16
UNKNOWN = "und"
# Texts of which no part fits better are in none of the languages.  Of 51,000 texts in one or
# more learned languages, fewer than one in 5,000 was below 0.24.
LEAST_FIT = 0.2
# Every text is taken to have so many more grams that fit well: a few letters say little against it.
GRANTED = 2
# Fit is judged in parts of about so many bytes, since a text may change its language.
PART = 256


def _letters() -> np.ndarray:
    """Bytes as the classifiers see them: letters in lower case, and a blank for anything else in ASCII."""
    table = np.arange(256, dtype=np.uint32)
    table[:128] = 32
    for c in range(ord("a"), ord("z") + 1):
        table[[c, c - 32]] = c
    return table


_LETTERS = _letters()


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed three-byte grams, one for each byte of the texts and two blanks after each, and where texts begin."""
    raw, offsets = joined_bytes(texts)
    n = len(offsets) - 1
    padded = np.full(len(raw) + 2 * n + 2, 32, np.uint32)
    sizes = np.diff(offsets)
    padded[np.arange(len(raw)) + np.repeat(np.arange(1, n + 1) * 2, sizes)] = _LETTERS[raw]
    hashed = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]) * np.uint32(2654435761)
    return hashed >> np.uint32(32 - GRAM_BITS), offsets[:-1] + 2 * np.arange(n)


# The gram of three blanks, which belongs to no word.
_BLANK = grams(pa.array([""]))[0][0]


def codewords(n: int) -> np.ndarray:
    """A row of bits for each of ``n`` languages: all ways to split up to six, else 16 random splits for each doubling."""
    if n < 2:
        return np.zeros((n, 0), bool)
    if n <= 6:
        return np.array([(0, *rest) for rest in itertools.product((0, 1), repeat=n - 1) if any(rest)], bool).T
    columns = 16 * int(n - 1).bit_length()
    bits = (constants(n * columns, 8) >> np.uint64(40) & np.uint64(1)).astype(bool).reshape(n, columns)
    return bits[:, bits.any(0) & ~bits.all(0)]


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # grams x bits: log odds of a set bit
    typical: np.ndarray  # per language: by how much a gram of it speaks for its codeword, on average

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The index of each text's language, its share of the belief in all languages, and its fit.

        The fit is by how much a gram speaks for a codeword, relative to what is typical, in the
        part of the text where that is clearest.
        """
        if len(self.languages) == 1 or not len(texts):
            return np.zeros(len(texts), np.int64), np.ones(len(texts)), np.ones(len(texts))
        index, starts = grams(texts)
        parts = np.maximum(1, np.diff([*starts, len(index)]) // PART)
        first = np.cumsum(parts) - parts
        cuts = np.repeat(starts - first * PART, parts) + np.arange(parts.sum()) * PART
        by_part = np.stack([np.add.reduceat(w[index], cuts) for w in self.weights.T], 1).astype(np.float64)
        odds = np.add.reduceat(by_part, first)
        signs = np.where(self.code, 1, -1)
        used = np.add.reduceat(index != _BLANK, cuts, dtype=np.int64)
        leads = (by_part @ signs.T / signs.shape[1] / self.typical).max(1) / np.maximum(used, 1)
        size = np.add.reduceat(used, first)
        fit = (np.maximum.reduceat(leads, first) * size + GRANTED) / (size + GRANTED)
        # Neighbouring grams share bytes, so three of them count as one observation.
        odds = np.clip(odds / 3, -50, 50)
        loss = np.logaddexp(0, -odds[:, None, :] * signs[None]).sum(2)
        belief = np.exp(loss.min(1)[:, None] - loss)
        return loss.argmin(1), 1 / belief.sum(1), fit


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gram counts per language of the rows of one task."""
    sums: dict[str, np.ndarray] = {}
    for batch in portions(batches, "text"):
        index, starts = grams(batch.column("text"))
        ends = [*starts[1:].tolist(), len(index)]
        for language, start, end in zip(batch.column("lang").to_pylist(), starts.tolist(), ends):
            own = sums.setdefault(language, np.zeros(1 << GRAM_BITS, np.int64))
            own += np.bincount(index[start:end], minlength=1 << GRAM_BITS)
    for language, own in sums.items():
        used = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(used), pa.string()), pa.array(used), pa.array(own[used])], ["lang", "gram", "n"]
        )


def fit(labelled: DataFrame, per_language: int = 4_000, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the classifiers on about ``per_language`` rows of each language, chosen by a hash of the text and the row.

    Rows without a text or a language are left out.  A language needs one row, and is learned
    too where few texts repeat in all of its rows.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("text is not null and lang is not null and text <> ''")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], codewords(0), np.zeros((1 << GRAM_BITS, 0), np.float32), np.zeros(0))
    shares = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, per_language / n))))
    draw = F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(1 << 30)) / (1 << 30)
    sums = rows.withColumn("draw", draw).where(F.col("draw") <= shares[F.col("lang")]).drop("draw").mapInArrow(_counted, "lang string, gram long, n long")
    table = sums.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    counts = np.zeros((len(languages), 1 << GRAM_BITS))
    at = {name: i for i, name in enumerate(languages)}
    counts[[at[x] for x in table.column("lang").to_pylist()], table.column("gram").to_numpy()] = table.column("n").to_numpy()
    shares_of = (counts + 0.05) / (counts + 0.05).sum(1, keepdims=True)
    code = codewords(len(languages))
    weights = [np.log(shares_of[bit].mean(0) / shares_of[~bit].mean(0)) for bit in code.T]
    weights = np.array(weights, np.float32).reshape(-1, 1 << GRAM_BITS).T
    shares_of[:, _BLANK] = 0
    typical = (shares_of @ weights * np.where(code, 1, -1)).sum(1) / shares_of.sum(1) / max(1, code.shape[1])
    return LanguageModel(languages, code, np.ascontiguousarray(weights), np.maximum(typical, 1e-9))


def identify(df: DataFrame, model: LanguageModel, text_col: str = "text", sure: float = 0.9) -> DataFrame:
    """Add ``lang_pred``, its ``lang_score`` from 0 to 1, ``lang_ambiguous`` where that is below ``sure``, and ``lang_fit``.

    ``lang_fit`` is about 1 for a text in the predicted language and below ``LEAST_FIT`` for
    one in none of the model's languages.  A text that is null or has no letter is ``und``
    with score and fit 0, and so is every text when the model knows no language.  Columns with these names are replaced.
    """
    made = {"lang_pred": "string", "lang_score": "double", "lang_ambiguous": "boolean", "lang_fit": "double"}
    kept = [c for c in df.columns if c not in made]
    schema = [*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept), *(f"{c} {t}" for c, t in made.items())]
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(shared.value.languages or [UNKNOWN], object)
        for batch in portions(batches, text_col):
            if shared.value.languages:
                best, score, fits = shared.value.predict(batch.column(text_col))
            else:
                best, score, fits = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            new = [pa.array(names[best].tolist(), pa.string()), pa.array(score), pa.array(score < sure), pa.array(fits)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *new], [*kept, *made])

    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return df.select(kept).mapInArrow(run, ", ".join(schema)).select(
        *kept,
        F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(lettered, F.col("lang_score")).otherwise(0.0).alias("lang_score"),
        (~lettered | F.col("lang_ambiguous")).alias("lang_ambiguous"),
        F.when(lettered, F.col("lang_fit")).otherwise(0.0).alias("lang_fit"),
    )
