"""Removing lines that many documents share, so that it can be undone.

The exact state is a reference table: which document holds which line key. Beside it
stand cuckoo filters, one per shard of the keys, that hold the keys found in enough
documents. A filter is asked first, so that only lines that are probably repeated meet
the reference table. Unlike a Bloom filter it can forget a key: documents are added and
deleted, and only keys that cross the limit change their shard's filter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.llm.common import stored

MIN_CHARS, MIN_DOCS = 20, 3
#: Buckets of a filter, each with four slots of 16 bits, and keys per shard, about.
BUCKETS, SHARD_KEYS = 1024, 2500
MAX_KICKS = 500
WHITE = b" \t\n\x0b\x0c\r"
KEY = ["key_a", "key_b"]


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit key of a line without outer white space and case of A-Z; None if short."""
    line = line.strip(WHITE).lower()
    if len(line) < min_chars or len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


class CuckooFilter:
    """A set of keys (two 64-bit integers) that may find keys it does not hold, but never
    misses one. ``slots`` is buckets x 4; 0 is free."""

    def __init__(self, slots: np.ndarray | None = None):
        self.slots = np.zeros((BUCKETS, 4), np.uint16) if slots is None else slots
        self.full = bool((self.slots == 65535).all())

    @staticmethod
    def places(a: int, b: int) -> tuple[int, int, int]:
        mark = b % 65533 + 1
        first = a // 65536 % BUCKETS
        return mark, first, first ^ CuckooFilter.other(mark)

    @staticmethod
    def other(mark: int) -> int:
        return mark * 40503 // 16 % (BUCKETS - 1) + 1

    def add(self, a: int, b: int) -> None:
        """Adds a key. A filter without room left answers yes to everything from then on,
        which costs time but no line."""
        mark, first, second = self.places(a, b)
        for at in (first, second):
            free = np.flatnonzero(self.slots[at] == 0)
            if len(free):
                self.slots[at, free[0]] = mark
                return
        at = first
        for kick in range(MAX_KICKS):
            if self.full:
                return
            slot = kick % 4
            mark, self.slots[at, slot] = int(self.slots[at, slot]), mark
            at ^= self.other(mark)
            free = np.flatnonzero(self.slots[at] == 0)
            if len(free):
                self.slots[at, free[0]] = mark
                return
        self.slots[:] = 65535
        self.full = True

    def remove(self, a: int, b: int) -> None:
        """Removes a key that was added."""
        if self.full:
            return
        mark, first, second = self.places(a, b)
        for at in (first, second):
            found = np.flatnonzero(self.slots[at] == mark)
            if len(found):
                self.slots[at, found[0]] = 0
                return

    def holds(self, a: int, b: int) -> bool:
        mark, first, second = self.places(a, b)
        return self.full or bool((self.slots[[first, second]] == mark).any())


def probably_held(buckets: Column) -> Column:
    """``CuckooFilter.holds`` in SQL, for the key in ``KEY`` and buckets of 64 bits."""
    mark = F.pmod("key_b", F.lit(65533)) + 1
    first = F.pmod(F.shiftright("key_a", 16), F.lit(BUCKETS)).cast("int")
    second = first.bitwiseXOR((F.pmod(F.floor(mark * 40503 / 16), F.lit(BUCKETS - 1)) + 1).cast("int"))
    tests = [F.shiftrightunsigned(F.get(buckets, at), 16 * k).bitwiseAND(F.lit(65535)).isin(mark, F.lit(65535))
             for at in (first, second) for k in range(4)]
    found = tests[0]
    for test in tests[1:]:
        found = found | test
    return found


@dataclass(frozen=True)
class LineIndex:
    held: DataFrame  # (key_a, key_b, id): the documents that hold each key
    filters: DataFrame  # (shard, buckets)
    shards: int
    min_docs: int = MIN_DOCS

    def repeated(self, held: DataFrame | None = None) -> DataFrame:
        """Reference counts: the keys in enough documents, with the largest id."""
        return (self.held if held is None else held).groupBy(*KEY).agg(
            F.count(F.lit(1)).alias("n_docs"), F.max("id").alias("last")).where(F.col("n_docs") >= self.min_docs)

    def changed(self, held: DataFrame) -> LineIndex:
        """This index with another reference table; keys that crossed the limit are added
        to their shard's filter or removed from it."""
        before, after = self.repeated().select(*KEY), self.repeated(held).select(*KEY)
        moves = after.join(before, KEY, "left_anti").withColumn("added", F.lit(True)).union(
            before.join(after, KEY, "left_anti").withColumn("added", F.lit(False))) \
            .withColumn("shard", shard_of(self.shards))

        def apply(key: tuple, old: pd.DataFrame, moved: pd.DataFrame) -> pd.DataFrame:
            slots = np.array(old.buckets.iloc[0], np.int64).view(np.uint16).reshape(-1, 4) if len(old) else None
            cuckoo = CuckooFilter(None if slots is None else slots.copy())
            for a, b, added in zip(moved.key_a.tolist(), moved.key_b.tolist(), moved.added.tolist()):
                (cuckoo.add if added else cuckoo.remove)(a, b)
            return pd.DataFrame({"shard": [key[0]], "buckets": [cuckoo.slots.reshape(-1).view(np.int64)]})

        filters = self.filters.groupBy("shard").cogroup(moves.groupBy("shard")).applyInPandas(
            apply, "shard long, buckets array<bigint>")
        return replace(self, held=held, filters=stored(filters))

    def with_documents(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
        return self.changed(stored(self.held.union(held_keys(docs, id_col, text_col)).distinct()))

    def without_documents(self, ids: DataFrame) -> LineIndex:
        """Forgets the documents whose ``id`` is in ``ids``."""
        return self.changed(stored(self.held.join(ids, "id", "left_anti").select(*KEY, "id")))

    def repeats(self) -> DataFrame:
        """(id, key): lines that their document loses, as a later one holds them too."""
        asked = self.held.withColumn("shard", shard_of(self.shards)).join(self.filters, "shard")
        likely = asked.where(probably_held(F.col("buckets"))).select(*KEY, "id")
        return likely.join(self.repeated(), KEY).where("id < last").select("id", *KEY)


def shard_of(shards: int) -> Column:
    return F.pmod(F.xxhash64(*KEY), F.lit(shards))


def held_keys(docs: DataFrame, id_col: str, text_col: str, min_chars: int = MIN_CHARS) -> DataFrame:
    """(key_a, key_b, id), once for each line key of a document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = {line_key(line, min_chars) for line in (text.as_py() or b"").split(b"\n")} - {None}
                ids += [i] * len(own)
                keys += own
            pairs = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(ids, pa.int64())], [*KEY, "id"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).mapInArrow(
        run, "key_a long, key_b long, id long")


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    held = stored(held_keys(docs, id_col, text_col).distinct())
    empty = LineIndex(held.limit(0), held.sparkSession.createDataFrame([], "shard long, buckets array<bigint>"), 1)
    return replace(empty, shards=1 + empty.repeated(held).count() // SHARD_KEYS).changed(held)


def drop_repeated_lines(docs: DataFrame, index: LineIndex, id_col: str = "doc_id",
                        text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, n_lines, n_dropped, text) for each document: its text without the lines
    that ``MIN_DOCS`` or more documents of the index hold, unless it is the one with the
    largest id. Null and empty texts have one empty line, which stays. Ids are whole
    numbers; rows that share one are seen as one document."""
    lost = index.repeats().groupBy("id").agg(F.collect_list(F.struct(*KEY)).alias("lost"))
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, dropped = [], [], []
            for text, gone in zip(batch.column(1), batch.column(2).to_pylist()):
                lines = (text.as_py() or b"").split(b"\n")
                keys = {np.array([g["key_a"], g["key_b"]], np.int64).tobytes() for g in gone or ()}
                kept = [line for line in lines if line_key(line, min_chars) not in keys] if keys else lines
                texts.append(b"\n".join(kept).decode("utf-8", "replace"))
                counts.append(len(lines))
                dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_lines", "n_dropped", "text"])

    return given.join(lost, "id", "left").select("id", "text", "lost").mapInArrow(
        run, "doc_id long, n_lines long, n_dropped long, text string")
