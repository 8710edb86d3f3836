"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Candidates come from prefixes of token combinations. A document's shingles are put in
one global order, rare ones first. Texts that are alike must share shingles in a short
prefix: there rare shingles are indexed one by one. Frequent shingles say little alone,
so they are dealt into classes and indexed as pairs within a class; the prefix grows by
one shingle for each class it touches, which keeps the search exact. Every candidate is
then verified on the whole sets.

Equal sets are merged first. Within a group of candidates, all are compared with a few
leaders at a time and linked ones drop out together, so a large group of near copies
costs a few passes and not all its pairs.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.llm.common import stored

SHINGLE_WORDS = 5
#: Similarity from which two documents are linked, in percent.
PERCENT = 80
#: Counters for shingle frequencies; a fixed table, whatever the size of the corpus.
CELLS, BLOCK_CELLS = 1 << 20, 1 << 13
#: A shingle counts as frequent if its counter exceeds the typical one by so many standard
#: deviations of chance.
FREQUENT_DEVIATIONS = 6
#: Shingles per class of frequent ones, on average.
CLASS_SHINGLES = 8
#: Leaders that a group's candidates are compared with in one pass, and passes before the
#: rest are paired off.
LEADERS, LEADER_PASSES = 8, 4
CHUNK_BYTES = 1 << 20
#: Words from this length on are replaced by a digest before they are hashed.
LONG_WORD = re.compile(rb"[^ \t-\r]{%d,}" % (CHUNK_BYTES // 2))

_WORD, _NEXT, _MIX = 0x9E3779B97F4A7C15 | 1, 0xC2B2AE3D27D4EB4F, np.uint64(0xD6E8FEB86659FD93)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def power_table(base: int, n: int) -> np.ndarray:
    """1, base, base ** 2, ... modulo 2 ** 64."""
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


POWERS = power_table(_WORD, CHUNK_BYTES + 1)
INVERSE = power_table(pow(_WORD, -1, 1 << 64), CHUNK_BYTES + 1)


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each run without ASCII white space, A-Z lower-cased."""
    out = []
    for chunk in chunks_of_words(data.lower()):
        b = np.frombuffer(chunk, np.uint8)
        inside = (b != 32) & ((b < 9) | (b > 13))
        edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        if not len(edge):
            continue
        starts, ends = edge[::2], edge[1::2]
        value = np.where(inside, b.astype(np.uint64) + np.uint64(1), np.uint64(0)) * POWERS[:len(b)]
        out.append(mixed(np.add.reduceat(value, starts) * INVERSE[starts] + (ends - starts).astype(np.uint64)))
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def chunks_of_words(data: bytes) -> Iterator[bytes]:
    """Pieces of at most ``CHUNK_BYTES``, cut at white space. A very long word is replaced
    by a digest of itself, in texts of any length."""
    start = 0
    for word in LONG_WORD.finditer(data) if 2 * len(data) >= CHUNK_BYTES else ():
        yield from cut_at_space(data[start:word.start()])
        yield b"\x00" + hashlib.sha256(word[0]).digest().hex().encode()
        start = word.end()
    yield from cut_at_space(data[start:])


def cut_at_space(data: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(data):
        end = start + CHUNK_BYTES
        if end < len(data):
            end = max(data.rfind(c, start, end) for c in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c")) + 1
        yield data[start:end]
        start = end


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams; a shorter text gives its whole word
    sequence, one without words nothing."""
    words = word_hashes(text or b"")
    if not len(words):
        return words
    n = min(SHINGLE_WORDS, len(words))
    h = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        h = mixed(h * np.uint64(_NEXT) + words[k:k + len(h)])
    return np.unique(h)


def cells(h: np.ndarray) -> np.ndarray:
    return (h % np.uint64(CELLS)).astype(np.int64)


def size_class(n: int) -> int:
    """Sets whose sizes differ by a quarter at most are in the same or the next class."""
    return int(np.floor(np.log(n) / np.log(1.25) + 1e-9))


def signatures(h: np.ndarray, counts: np.ndarray, frequent: float) -> np.ndarray:
    """What a set is indexed under: two sets with enough in common share one."""
    return limited_signatures(h, counts, frequent)[0]


def limited_signatures(h: np.ndarray, counts: np.ndarray, frequent: float) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of a set and for each the size of the largest set that it can lead to.

    The further back a signature stands in the common order, the more shingles come before
    it that a partner found only here must lack, and the smaller that partner must be. Two
    similar sets share a signature that leads from each to the other."""
    n = len(h)
    count = counts[cells(h)]
    often = count > frequent
    order = np.lexsort((h, count))
    order = order[np.argsort(often[order], kind="stable")]
    h, often = h[order], often[order]
    needed = n - -(-PERCENT * n // 100) + 1  # more strangers than a partner can leave
    rare = int((~often).sum())
    out, strangers = [mixed(h[:min(rare, needed)])], [np.arange(min(rare, needed))]
    common = h[rare:]
    for size in (size_class(n), size_class(n) + 1) if rare < needed else ():
        classes = max(1, int(1.25 ** size) // CLASS_SHINGLES)
        of = (mixed(common) % np.uint64(classes)).astype(np.int64)
        # A class counts from its second shingle on.
        again = np.ones(len(of), np.int64)
        again[np.unique(of, return_index=True)[1]] = 0
        before = rare + np.concatenate([[0], np.cumsum(again)])
        enough = np.searchsorted(before[1:], needed) + 1
        by_class = np.argsort(of[:enough], kind="stable")
        part, part_of = common[:enough][by_class], of[:enough][by_class]
        for step in range(1, len(part)):
            same = part_of[step:] == part_of[:-step]
            if not same.any():
                break
            a, b = part[:-step][same], part[step:][same]
            out.append(mixed(mixed(np.minimum(a, b)) + np.maximum(a, b) + np.uint64(size)))
            strangers.append(before[by_class[step:][same]])
    found, first = np.unique(np.concatenate(out), return_index=True)
    shared = n - np.concatenate(strangers)[first]  # at most
    return found, (100 + PERCENT) * shared // PERCENT - n


def similar(common: int, a: int, b: int) -> bool:
    """Whether sets of ``a`` and ``b`` shingles with ``common`` ones are linked."""
    return 100 * common >= PERCENT * (a + b - common)


def outline(h: np.ndarray) -> bytes:
    """A bit for each shingle's hash, in a table of at least eight bits a shingle."""
    bits = np.zeros(1 << (8 * len(h) + 63).bit_length(), np.uint8)
    bits[(h % np.uint64(len(bits))).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def can_be_similar(x: bytes, y: bytes, a: int, b: int) -> bool:
    """False only if the outlines show that too few shingles are shared: every bit that
    the other outline lacks is a shingle that the other set lacks."""
    p, q = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
    size = min(len(p), len(q))
    p, q = (np.bitwise_or.reduce(v.reshape(-1, size)) for v in (p, q))
    common = min(a - int(np.bitwise_count(p & ~q).sum()), b - int(np.bitwise_count(q & ~p).sum()))
    return similar(common, a, b)


def text_rows(batches: Iterator[pa.RecordBatch], names: list[str], rows) -> Iterator[pa.RecordBatch]:
    """For each (id, text) what ``rows(shingles)`` gives, columns of equal length, with the
    id in front."""
    def joined() -> pa.RecordBatch:
        columns = [np.concatenate(c) if isinstance(c[0], np.ndarray) else sum(c, []) for c in zip(*found)]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), *map(pa.array, columns)], ["id", *names])

    for batch in batches:
        ids, found, waiting = [], [], 0
        for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            columns = rows(shingles(text.as_py()))
            ids.append(np.full(len(columns[0]), i))
            found.append(columns)
            waiting += len(columns[0])
            if waiting > 1 << 18:
                yield joined()
                ids, found, waiting = [], [], 0
        if ids:
            yield joined()


def per_text(docs: DataFrame, schema: str, rows) -> DataFrame:
    """Rows for each text of ``docs`` (id, text), see ``text_rows``."""
    names = [c.split()[0] for c in schema.split(", ")]
    return docs.select("id", F.col("text").cast("binary")).mapInArrow(
        lambda batches: text_rows(batches, names, rows), f"id long, {schema}")


def set_hash(h: np.ndarray, k: int = _NEXT) -> np.ndarray:
    """A hash of a set of shingles, as an array of one whole number."""
    return np.array([mixed(h * np.uint64(k)).sum(dtype=np.uint64)]).view(np.int64)


def set_keys(docs: DataFrame) -> DataFrame:
    """The size, two independent hashes and the outline of each text's set of shingles, with
    ``block`` -1. In the same pass each task counts in how many sets every cell of a fixed
    table occurs; its counts come compressed in ``data``, cut in blocks from 0 on."""
    schema = "id long, n long, hash_a long, hash_b long, data binary, block long"
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)

        def rows(h: np.ndarray) -> list:
            total[cells(h)] += 1  # two of a text in one cell count once
            return [np.array([len(h)]), set_hash(h), set_hash(h, _WORD), [outline(h)], np.array([-1])]

        yield from text_rows(batches, names[1:], rows)
        none = pa.array([None], pa.int64())
        for k, part in enumerate(total.reshape(-1, BLOCK_CELLS)):
            yield pa.RecordBatch.from_arrays([none, none, none, none, pa.array([zlib.compress(part.tobytes(), 1)]), pa.array([k])], names)

    return docs.select("id", F.col("text").cast("binary")).mapInArrow(run, schema)


def shingle_counts(parts: DataFrame) -> np.ndarray:
    """The sum of all tasks' counts (block, data), added up block by block."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, n in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[k] = total.get(k, 0) + np.frombuffer(zlib.decompress(n.as_py()), np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int64()), pa.array([n.tobytes() for n in total.values()], pa.binary())], ["block", "data"])

    counts = np.zeros((CELLS // BLOCK_CELLS, BLOCK_CELLS), np.int64)
    for row in parts.select("block", "data").repartition("block").mapInArrow(add, "block long, data binary").collect():
        counts[row.block] = np.frombuffer(row.data, np.int64)  # CELLS numbers in all
    return counts.reshape(-1)


def connected(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (id, label) after the ``links`` (a, b): linked ids share the smallest
    label. Only labels that links join are worked on. Each round takes the neighbours'
    smallest root and then that root's own."""
    ends = links.join(labels.select(F.col("id").alias("a"), F.col("label").alias("x")), "a").join(
        labels.select(F.col("id").alias("b"), F.col("label").alias("y")), "b").where("x != y")
    both = stored(ends.select("x", "y").union(ends.select("y", "x")).distinct())
    roots, changed = both.select(F.col("x").alias("label")).distinct().withColumn("root", F.col("label")), True
    while changed:
        near = both.join(roots, both.y == roots.label).groupBy("x").agg(F.min("root").alias("near"))
        lower = roots.join(near, roots.label == near.x).select("label", "root", F.least("root", "near").alias("next"))
        # A root that itself moves takes all its members along.
        moves = lower.where("root > next").groupBy("root").agg(F.min("next").alias("to"))
        moved = stored(lower.join(moves, "root", "left").select(
            "label", "root", F.least("next", F.coalesce("to", "next")).alias("next")))
        changed = not moved.where("root > next").isEmpty()
        roots = moved.select("label", F.col("next").alias("root"))
    return stored(labels.join(roots, "label", "left").select("id", F.coalesce("root", "label").alias("label")))


def tested_pairs(pairs: DataFrame, sides: DataFrame, test) -> DataFrame:
    """Those of ``pairs`` (a, b) for which ``test`` holds between the two ``data`` and
    sizes ``n`` in ``sides`` (id, n, data)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [test(*(v.as_py() for v in row)) for row in zip(*batch.columns[2:])]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    first = sides.select(F.col("id").alias("a"), F.col("data").alias("x"), F.col("n").alias("n_x"))
    second = sides.select(F.col("id").alias("b"), F.col("data").alias("y"), F.col("n").alias("n_y"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y", "n_x", "n_y").mapInArrow(
        run, "a long, b long")


def sets_alike(x: bytes, y: bytes, a: int, b: int) -> bool:
    common = np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True)
    return similar(len(common), a, b)


def linked_pairs(pairs: DataFrame, outlines: DataFrame, given: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose whole sets are alike. Outlines rule most others out, so
    that few texts are read again."""
    likely = stored(tested_pairs(pairs, outlines, can_be_similar))
    ids = stored(likely.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    sets = stored(per_text(given.join(ids, "id", "left_semi"), "n long, data binary",
                           lambda h: [np.array([len(h)]), [h.tobytes()]]))
    return tested_pairs(likely, sets, sets_alike)


def close_in_size(a: str, b: str):
    return (F.col(a) * 100 >= F.col(b) * PERCENT) & (F.col(b) * 100 >= F.col(a) * PERCENT)


def distinct_groups(members: DataFrame) -> DataFrame:
    """``members`` (sig, id, n) without signatures that have the same members as another,
    or only one."""
    groups = members.groupBy("sig").agg(
        F.count(F.lit(1)).alias("size"), *(F.expr(f"bit_xor(xxhash64({k}, id))").alias(f"h{k}") for k in (1, 2)))
    picked = groups.where("size > 1").groupBy("size", "h1", "h2").agg(F.min("sig").alias("sig"))
    return members.join(picked.select("sig"), "sig", "left_semi")


def link_candidates(members: DataFrame, outlines: DataFrame, given: DataFrame) -> DataFrame:
    """Labels (id, label) of the connected candidates. ``members``: (sig, id, n)."""
    labels = stored(members.select("id").distinct().withColumn("label", F.col("id")))
    tested, settled = None, False
    for turn in range(LEADER_PASSES + 1):
        # Only signatures whose members are not all connected yet have pairs left to test.
        now = members.join(labels, "id")
        open_sigs = now.groupBy("sig").agg(
            F.min("label").alias("low"), F.max("label").alias("high"), F.count(F.lit(1)).alias("size"),
            F.array_distinct(F.array(*(F.min_by(F.struct("id", "n", "label"), F.xxhash64(F.lit(turn), F.lit(k), "id"))
                                       for k in range(LEADERS)))).alias("leads")).where("low < high")
        members = stored(now.join(open_sigs.select("sig", "leads", "size"), "sig"))
        rows, pairs = members.agg(F.count(F.lit(1)), F.sum("size")).first()
        if not rows:
            return labels
        last = turn == LEADER_PASSES or pairs <= 4 * rows or (settled and pairs <= 64 * rows)
        if last:  # small groups: all pairs that are not connected
            left, right = members.select("sig", "id", "n", "label"), members.select(
                "sig", F.col("id").alias("id2"), F.col("n").alias("n2"), F.col("label").alias("label2"))
            found = left.join(right, "sig").where((F.col("id") < F.col("id2")) & (F.col("label") != F.col("label2")))
        else:
            found = members.withColumn("lead", F.explode("leads")).where("label != lead.label").select(
                "id", "n", F.col("lead.id").alias("id2"), F.col("lead.n").alias("n2"))
        pairs = found.where(close_in_size("n", "n2")).select(
            F.least("id", "id2").alias("a"), F.greatest("id", "id2").alias("b")).distinct()
        pairs = stored(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"))
        links = stored(linked_pairs(pairs, outlines, given))
        labels = connected(labels, links)
        settled = links.count() < pairs.count() / 20  # what is left are hardly near copies
        if last:
            return labels
        tested = pairs if tested is None else tested.union(pairs)
        members = members.select("sig", "id", "n")
    return labels


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents that are linked by a similarity of ``PERCENT`` or more.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest id reachable over links. Texts without words, null ones included, have
    no shingles and stand alone. Ids are whole numbers; rows that share an id are one
    document of several texts and get one component.
    """
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    keys = stored(set_keys(given))
    prints = keys.where("block < 0")
    key = ["n", "hash_a", "hash_b"]
    equal = prints.where("n > 0").groupBy(*key).agg(F.min("id").alias("first"))
    firsts = stored(prints.join(equal, key, "left").select("id", "n", F.coalesce("first", "id").alias("first")))

    counts = shingle_counts(keys.where("block >= 0"))
    typical = float(np.median(counts))
    frequent = typical + max(8.0, FREQUENT_DEVIATIONS * typical ** 0.5)

    def indexed(h: np.ndarray) -> list[np.ndarray]:
        if not len(h):
            return [np.empty(0, np.int64)] * 3
        found, largest = limited_signatures(h, counts, frequent)
        return [found.view(np.int64), np.repeat(set_hash(h), len(found)), largest]

    # Equal sets are filed under their hash, so that copies make no candidates. Dealt once by
    # signature, the index serves both the search for shared ones and the join with them.
    index = per_text(given, "sig long, hash_a long, largest long", indexed).drop("id").repartition("sig")
    shared = index.groupBy("sig").agg(F.min("hash_a").alias("low"), F.max("hash_a").alias("high"),
                                      F.max("largest").alias("limit")).where("low < high")
    members = stored(index.join(shared.select("sig", "limit"), "sig").distinct())
    members = members.join(equal.select("hash_a", "n", "first"), "hash_a").where("n <= limit")
    # Only sets of similar size can be alike: a signature is split by size class.
    size, last = (F.floor(F.log(c) / np.log(1.25) + 1e-9) for c in ("n", "largest"))
    members = members.withColumn("size", F.explode(F.when(last > size, F.array(size, size + 1)).otherwise(F.array(size))))
    members = members.select(F.xxhash64("sig", "size").alias("sig"), F.col("first").alias("id"), "n", "largest")
    # Who is led to smaller sets only than there are has no partner here.
    smallest = F.min("n").over(Window.partitionBy("sig"))
    members = stored(members.withColumn("smallest", smallest).where("largest >= smallest").select("sig", "id", "n").distinct())
    labels = link_candidates(stored(distinct_groups(members)), prints.select("id", "n", "data"), given)
    return firsts.join(labels.withColumnRenamed("id", "first"), "first", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("label", "first").alias("component_id"))
