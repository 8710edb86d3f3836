"""Rearranging texts so that a model learns to fill in a missing middle.

Texts are cut at code points but stored as UTF-8, so each cut needs its byte offset. A
learned index gives it: straight segments are fitted to the offsets of all code points
within a fixed error, a cut is predicted from its segment, and the stored residual makes
it exact. Plain ASCII is one segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of the texts that are rearranged, and of those the percent with the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Largest error of a segment; residuals fit in one byte.
ERROR = 127
#: Bytes of a text that are fitted at a time.
BLOCK_BYTES = 1 << 20


class BoundaryIndex:
    """Byte offset of every code point of a UTF-8 text, and of its end."""

    def __init__(self, data: np.ndarray):
        segments, residuals, rank = [], [], 0
        for start in range(0, len(data) + 1, BLOCK_BYTES):
            block = data[start:start + BLOCK_BYTES]
            offsets = np.flatnonzero((block & 0xC0) != 0x80) + start
            if start + BLOCK_BYTES > len(data):
                offsets = np.append(offsets, len(data))
            self.fit(offsets, rank, segments, residuals)
            rank += len(offsets)
        self.first, self.start, self.rise, self.run = np.array(segments, np.int64).T
        self.residual = np.concatenate(residuals)

    @staticmethod
    def fit(offsets: np.ndarray, rank: int, segments: list, residuals: list) -> None:
        """Adds segments for code points from ``rank`` on, halving those that err too much."""
        open_parts = [(0, len(offsets))] if len(offsets) else []
        while open_parts:
            low, high = open_parts.pop()
            part, run = offsets[low:high], max(high - low - 1, 1)
            rise = int(part[-1] - part[0])
            error = part - part[0] - np.arange(high - low) * rise // run
            if np.abs(error).max() <= ERROR:
                segments.append((rank + low, int(part[0]), rise, run))
                residuals.append(error.astype(np.int8))
            else:
                middle = (low + high) // 2
                open_parts += [(middle, high), (low, middle)]

    def offset(self, rank: int) -> int:
        s = int(np.searchsorted(self.first, rank, "right")) - 1
        predicted = self.start[s] + (rank - self.first[s]) * self.rise[s] // self.run[s]
        return int(predicted + self.residual[rank])


def rearranged(data: bytes, form: str, low: int, high: int) -> bytes:
    """The text with a mark before each of its three parts, in the order of ``form``."""
    index = BoundaryIndex(np.frombuffer(data, np.uint8))
    a, b = index.offset(low), index.offset(high)
    prefix, middle, suffix = PREFIX.encode() + data[:a], MIDDLE.encode() + data[a:b], SUFFIX.encode() + data[b:]
    return prefix + suffix + middle if form == "psm" else suffix + prefix + middle


@F.arrow_udf(StringType())
def rearranged_texts(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    for texts, forms, lows, highs in batches:
        rows = zip(texts.cast(pa.large_binary()), forms.to_pylist(), lows.to_pylist(), highs.to_pylist())
        yield pa.array([t.as_py() if form == "plain" else rearranged(t.as_py(), form, low, high)
                        for t, form, low, high in rows], pa.binary()).cast(pa.string())


def draw(doc_id: Column, seed: int, k: int) -> Column:
    """The ``k``-th of eight whole numbers below 2**32 drawn for a row."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * k - 7, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """Cuts each text in three at random and puts the middle last.

    Returns the id, ``n`` (code points), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``. Form ``psm`` is prefix, suffix, middle, ``spm`` suffix, prefix, middle. A
    tenth of the texts stay ``plain``, as do empty ones and those that hold a mark already;
    their part sizes are null. Null counts as empty. Draws depend on the id and ``seed``
    alone: reruns agree, and rows that repeat an id are cut at the same draws.
    """
    text, n = F.coalesce(F.col(text_col), F.lit("")), F.col("n")
    rows = docs.select(F.col(id_col), text.alias("_text")).withColumn("n", F.length("_text").cast("long"))
    a, b, c, d = (draw(F.col(id_col), seed, k) for k in (1, 2, 3, 4))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("_text", F.lit(mark))
    form = F.when((n == 0) | marked | (c % 100 >= REARRANGED), "plain").when(d % 100 < SUFFIX_FIRST, "spm").otherwise("psm")
    rows = rows.withColumns({"form": form, "_low": F.least(a % (n + 1), b % (n + 1)), "_high": F.greatest(a % (n + 1), b % (n + 1))})
    cut = F.col("form") != "plain"
    return rows.select(
        id_col, "n", "form", F.when(cut, F.col("_low")).alias("prefix_chars"),
        F.when(cut, F.col("_high") - F.col("_low")).alias("middle_chars"),
        rearranged_texts("_text", "form", "_low", "_high").alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from. Rearranged texts hold no marks of their own,
    and no mark can arise where two parts meet, so the marks tell the parts apart."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, middle = (F.get(parts, F.lit(k)) for k in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(
        form == "spm", F.concat(second, middle, first)).otherwise(output)
