"""Language identification with bit-sliced Bloom filters of letter n-grams.

All languages share one Bloom filter whose cells are bitmasks: bit ``l`` of a cell
belongs to language ``l``. Looking up an n-gram and-s its cells and gives every
language that contains it at once. A text is scored by counting, per language, the
n-grams found, less those expected from false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.llm.common import sample_per_class, stored, text_blocks

#: Letters per n-gram; word ends count as one.
ORDER = 3
#: Texts learned from, for each language.
SAMPLE_DOCS = 2000
#: Share of a language's n-grams from which one counts as part of the language. It
#: bounds what learning gathers: at most 1 / MIN_RATE n-grams a language.
MIN_RATE = 2e-5
#: An n-gram this many times rarer than in another language counts as foreign.
FOREIGN = 20
#: Cells of the filter and cells read for each n-gram.
CELL_BITS, PROBES = 20, 2
BLOCK_CHARS = 1 << 20

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


@cache
def letter_table() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngrams(text: str) -> np.ndarray:
    """Hashes of the n-grams of a lower-cased text; runs of other characters count
    as one word end. N-grams without two letters are left out."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = letter_table()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # the first other character after a letter ends the word
    codes = np.where(letter, codes, 0)[keep].astype(np.uint64)
    if len(codes) < ORDER:
        return np.empty(0, np.uint64)
    n = len(codes) - ORDER + 1
    out = np.zeros(n, np.uint64)
    for k in range(ORDER):
        out = out << np.uint64(21) | codes[k:k + n]
    return out[(codes[:n] > 0) | (codes[1:n + 1] > 0)]


def cells(grams: np.ndarray) -> list[np.ndarray]:
    shift = np.uint64(64 - CELL_BITS)
    return [(grams * mix >> shift).astype(np.int64) for mix in _MIX[:PROBES]]


@dataclass(frozen=True)
class LanguageFilter:
    languages: list[str]
    masks: np.ndarray  # cells x bytes; each byte holds eight languages
    false_positive: np.ndarray  # chance that a language's bits are set by others

    @classmethod
    def build(cls, contained: pd.DataFrame) -> LanguageFilter:
        """``contained``: rows (lang, gram), one for each n-gram of a language."""
        languages = sorted(contained.lang.unique())
        masks = np.zeros((1 << CELL_BITS, (len(languages) + 7) // 8), np.uint8)
        fill = np.zeros(len(languages))
        for i, lang in enumerate(languages):
            grams = contained.gram[contained.lang == lang].to_numpy(np.int64).view(np.uint64)
            used = np.unique(np.concatenate(cells(grams)))
            masks[used, i // 8] |= np.uint8(1 << i % 8)
            fill[i] = len(used) / len(masks)
        return cls(languages, masks, fill ** PROBES)

    def found(self, grams: np.ndarray) -> np.ndarray:
        """How many of the n-grams each language contains, by the filter."""
        counts = np.zeros(self.masks.shape[1] * 8)
        at = cells(grams)
        bits = np.arange(256)[:, None] >> np.arange(8) & 1
        for k in range(self.masks.shape[1]):
            mask = self.masks[at[0], k]
            for more in at[1:]:
                mask = mask & self.masks[more, k]
            counts[8 * k:8 * k + 8] = np.bincount(mask, minlength=256) @ bits
        return counts[:len(self.languages)]

    def shares(self, found: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Texts x languages: the share of n-grams contained, without the false positives."""
        expected = total[:, None] * self.false_positive
        return np.clip((found - expected) / (1 - self.false_positive) / np.maximum(total, 1)[:, None], 0, 1)


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          sample_docs: int = SAMPLE_DOCS) -> LanguageFilter | None:
    """Fits a filter on up to ``sample_docs`` texts of each language. Rows without
    language or text are ignored; None if nothing is left."""
    known = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")).where("lang is not null")
    picked = stored(sample_per_class(known, "lang", "id", sample_docs).select("id").distinct())
    sample = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")) \
        .where("lang is not null and text is not null").join(F.broadcast(picked), "id", "left_semi")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang").text:
                for block in text_blocks(list(texts), BLOCK_CHARS):
                    grams, n = np.unique(ngrams("\n".join(piece for _, piece in block).lower()), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": n})

    counts = stored(sample.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
                    .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counts.join(F.broadcast(totals), "lang").withColumn("rate", F.col("n") / F.col("total"))
    highest = rates.groupBy("gram").agg(F.max("rate").alias("highest"))
    contained = rates.where(F.col("rate") >= MIN_RATE).join(highest, "gram") \
        .where(F.col("rate") * FOREIGN >= F.col("highest")).select("lang", "gram").toPandas()
    return LanguageFilter.build(contained) if len(contained) else None


def identify(docs: DataFrame, model: LanguageFilter | None, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """The language of each text: (doc_id, lang_pred, score).

    ``score`` is the winner's part of all languages' shares. Texts that are null or
    have no letter give ``und`` with score 0, as do all texts without a model; a text
    with letters but no known n-gram gets the first language with score 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            letters = np.array([any(map(str.isalpha, t)) for t in texts], bool)
            if model is None:
                best, score, names = np.zeros(len(texts), int), np.zeros(len(texts)), ["und"]
            else:
                found, total = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
                for block in text_blocks(texts, BLOCK_CHARS, ORDER - 1):
                    for i, piece in block:
                        grams = ngrams(f" {piece.lower()} ")
                        found[i] += model.found(grams)
                        total[i] += len(grams)
                shares = model.shares(found, total)
                best, names = shares.argmax(1), model.languages
                score = shares.max(1) / np.maximum(shares.sum(1), 1e-12)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([names[b] if ok else "und" for b, ok in zip(best, letters)], pa.string()),
                 pa.array(np.where(letters, score, 0.0), pa.float64())], ["doc_id", "lang_pred", "score"])

    given = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = given.schema["doc_id"].dataType.simpleString()
    return given.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
