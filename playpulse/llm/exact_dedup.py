"""Exact deduplication with polynomial fingerprints that compose.

A text is hashed chunk by chunk as a polynomial over its bytes. The hash of two
chunks side by side is ``hash(a) * base ** len(b) + hash(b)``, so chunks can be
hashed apart, in any order, and combined. Texts with equal fingerprints are then
compared byte for byte: their chunks meet in a grouped minimum and maximum,
which partial aggregation reduces before the shuffle however many copies exist.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.llm.common import stored

#: Two primes below 2**31 with a base each; together they give 62 bits.
MODULI = (2147483647, 2147483629)
BASES = (911382323, 972663749)
#: Bytes per chunk. Sums of 2**16 products below 2**39 fit in 64 bits.
CHUNK_BYTES = 1 << 16

Fingerprint = tuple[int, int, int]  # number of bytes, one hash per modulus
EMPTY: Fingerprint = (0, 0, 0)

KEY = ["n_bytes", "hash_a", "hash_b"]


def powers(base: int, modulus: int, n: int) -> np.ndarray:
    """``base ** (n - 1), ..., base, 1`` modulo ``modulus``."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        shift = np.uint64(pow(base, len(out), modulus))
        out = np.concatenate([out * shift % np.uint64(modulus), out])
    return out[len(out) - n:]


def chunk_fingerprint(chunk: bytes, tables: list[np.ndarray]) -> Fingerprint:
    data = np.frombuffer(chunk, np.uint8).astype(np.uint64) + np.uint64(1)
    n = len(data)
    a, b = (int(np.dot(data, t[len(t) - n:])) % m for t, m in zip(tables, MODULI))
    return n, a, b


def combine(left: Fingerprint, right: Fingerprint) -> Fingerprint:
    """Fingerprint of the concatenation of two byte strings."""
    a, b = ((x * pow(base, right[0], m) + y) % m
            for x, y, base, m in zip(left[1:], right[1:], BASES, MODULI))
    return left[0] + right[0], a, b


def fingerprint(data: bytes, tables: list[np.ndarray], chunk_bytes: int = CHUNK_BYTES) -> Fingerprint:
    total = EMPTY
    for start in range(0, len(data), chunk_bytes):
        total = combine(total, chunk_fingerprint(data[start:start + chunk_bytes], tables))
    return total


def normalised(text: pa.Scalar) -> bytes:
    return (text.as_py() or b"").lower()  # on bytes only A-Z change


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 with_text: bool = False) -> DataFrame:
    """One row per document: ``id``, the fingerprint and the SHA-256 of the text
    after lower-casing A-Z, and on request that text's bytes. Null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [powers(b, m, CHUNK_BYTES) for b, m in zip(BASES, MODULI)]
        for batch in batches:
            found, digests, texts = [], [], []
            for text in batch.column(1):
                data = normalised(text)
                found.append(fingerprint(data, tables))
                digests.append(hashlib.sha256(data).hexdigest())
                if with_text:
                    texts.append(data)
            columns = [batch.column(0), *(pa.array([f[i] for f in found], pa.int64()) for i in range(3)),
                       pa.array(digests, pa.string())]
            names = ["id", *KEY, "text_sha256"]
            if with_text:
                columns, names = [*columns, pa.array(texts, pa.binary())], [*names, "text"]
            yield pa.RecordBatch.from_arrays(columns, names)

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    return given.mapInArrow(run, f"id {kind}, n_bytes long, hash_a long, hash_b long, text_sha256 string"
                            + ", text binary" * with_text)


def text_chunks(docs: DataFrame, text_col: str = "text", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The normalised bytes of each text in pieces: (fingerprint, chunk_no, chunk)."""
    schema = pa.schema([*((k, pa.int64()) for k in KEY), ("chunk_no", pa.int64()), ("chunk", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [powers(b, m, CHUNK_BYTES) for b, m in zip(BASES, MODULI)]
        for batch in batches:
            rows = []
            for text in batch.column(0):
                data = normalised(text)
                key = dict(zip(KEY, fingerprint(data, tables)))
                rows += [key | {"chunk_no": k, "chunk": data[start:start + chunk_bytes]}
                         for k, start in enumerate(range(0, len(data), chunk_bytes))]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return docs.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(
        run, "n_bytes long, hash_a long, hash_b long, chunk_no long, chunk binary")


def unequal_groups(chunks: DataFrame) -> DataFrame:
    """Fingerprints under which different texts meet. A group is equal when the
    smallest and the largest chunk agree at every position."""
    per_chunk = chunks.groupBy(*KEY, "chunk_no").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
    return per_chunk.where(F.col("low") != F.col("high")).select(*KEY).distinct()


def grouped(prints: DataFrame, by: list[str]) -> DataFrame:
    """``prints`` with the largest id and the number of rows of each group of
    several; rows that stand alone keep nulls there."""
    groups = prints.groupBy(*by).agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return prints.join(groups.where("group_size > 1"), by, "left")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents whose texts are identical after lower-casing A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id of
    the group), ``group_size``, ``kept`` and ``text_sha256``. Null and empty
    texts form one group. Rows that repeat an id count as rows of the group and
    are all marked alike. An empty table gives no rows.
    """
    prints = stored(fingerprints(docs, id_col, text_col))
    repeated = stored(prints.groupBy(*KEY).count().where("count > 1").select(*KEY))
    unequal = stored(unequal_groups(text_chunks(docs, text_col).join(repeated, KEY, "left_semi")))

    columns = ["id", "keep_id", "group_size", "text_sha256"]
    if unequal.isEmpty():
        rows = grouped(prints, KEY).select(*columns)
    else:  # different texts share a fingerprint: there the text itself forms the groups
        clashing = fingerprints(docs, id_col, text_col, with_text=True).join(unequal, KEY, "left_semi")
        rows = grouped(prints.join(unequal, KEY, "left_anti"), KEY).select(*columns).unionByName(
            grouped(clashing, ["text"]).select(*columns))
    keep = F.coalesce("keep_id", "id")
    return rows.select(F.col("id").alias("doc_id"), keep.alias("keep_id"),
                       F.coalesce("group_size", F.lit(1)).alias("group_size"),
                       F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256")
