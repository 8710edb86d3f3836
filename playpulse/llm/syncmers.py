"""Document fingerprints from closed syncmers.

Texts are read as pieces of up to four characters that start anew with every word. A
run of ``LENGTH`` pieces is an anchor if the smallest of its inner runs, by hash, is the
first or the last one. That depends on the run alone, so a passage has the same anchors
wherever it stands, and an edit changes only those that it touches. A fingerprint keeps
the anchors with the smallest hashes. All steps are built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playpulse.llm.common import SPACE, stored

PIECE = f"[^{SPACE}]{{1,4}}"
#: Pieces of an inner run and of an anchor.
INNER, LENGTH = 2, 6
#: Below this many pieces, single pieces count as anchors too.
SHORT = 32
#: Anchors in a fingerprint.
KEPT = 128
#: Documents that one task puts in order at a time, about.
RANGE_ROWS = 50_000


def anchors(text: str) -> str:
    """SQL for the closed syncmers of the column ``text``: an array of structs (position,
    hash), where positions count pieces from 0. Null and blank texts have none."""
    span = LENGTH - INNER
    middle = ", ".join(f"get(r, i + {k})" for k in range(1, span))
    whole = ", ".join(f"get(r, i + {k})" for k in range(0, span + 1, INNER))
    return bound("r", f"""transform(
        filter(sequence(0, greatest(size(r) - {span + INNER}, 0)),
               i -> least(get(r, i), get(r, i + {span})) <= least({middle})),
        i -> struct(i as position, xxhash64({whole}) as hash))""", runs(text))


def bound(name: str, expression: str, value: str) -> str:
    """SQL for ``expression`` with ``value``, computed once, under ``name``."""
    return f"transform(array({value}), {name} -> {expression})[0]"


def runs(text: str) -> str:
    """SQL for a hash of each run of ``INNER`` pieces, the last one cut short."""
    more = ", ".join(f"get(p, j + {k})" for k in range(1, INNER))
    return bound("p", f"transform(p, (x, j) -> xxhash64(x, {more}))",
                 f"regexp_extract_all(coalesce({text}, ''), '{PIECE}', 0)")


def fingerprint(text: str) -> Column:
    """The smallest hashes of the anchors, as whole numbers of 32 bits in order."""
    short = f"if(size(r) < {SHORT}, r, array())"
    inner = anchors(text)
    return F.slice(F.array_sort(F.array_distinct(F.transform(
        F.expr(f"concat(transform({inner}, a -> a.hash), {bound('r', short, runs(text))})"),
        lambda h: F.shiftright(h, 32).cast("int")))), 1, KEPT)


def printed(hashes: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each anchor."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common anchors, 0 to 1: that among the smallest hashes of both
    fingerprints. Two texts without anchors are alike."""
    smallest = F.slice(F.array_sort(F.array_union(a, b)), 1, KEPT)
    common = F.size(F.array_intersect(F.array_intersect(smallest, a), b))
    return F.when(F.size(smallest) == 0, 1.0).otherwise(common / F.size(smallest))


def neighbours(ids: DataFrame) -> DataFrame:
    """``ids`` (id, n) with the row before each in descending order of id: ``before`` and
    ``n_before``. The first row follows the last. Ids are put in order range by range;
    only each range's last row meets the others."""
    ranges = max(1, ids.count() // RANGE_ROWS)
    placed = stored(ids.repartitionByRange(ranges, F.desc("id")).withColumn("part", F.spark_partition_id()))
    within = placed.withColumn("last", F.lag(F.struct("id", "n")).over(Window.partitionBy("part").orderBy(F.desc("id"))))
    ends = placed.groupBy("part").agg(F.min_by(F.struct("id", "n"), "id").alias("end"))
    around = Window.orderBy("part")
    ends = ends.select("part", F.coalesce(
        F.lag("end").over(around),
        F.last("end").over(around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("end"))
    return within.join(ends, "part").select("id", F.coalesce("last", "end").alias("last")).select(
        "id", F.col("last.id").alias("before"), F.col("last.n").alias("n_before"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints each text and an edited one, whose last third is replaced by as much
    from the start of the next document in descending order of id.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``, the likeness to the edited
    text and to the next document. Null counts as empty; ids must be distinct.
    """
    given = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    prints = stored(given.select("id", F.length("text").cast("long").alias("n"), fingerprint("text").alias("print")))
    order = stored(neighbours(prints.select("id", "n")))
    # Each text sends its start to the document before it.
    starts = given.join(order, "id").join(prints.select("id", F.col("print").alias("next_print")), "id").select(
        F.col("before").alias("id"), F.expr("left(text, int(n_before div 3))").alias("start"), "next_print")
    edited = given.join(starts, "id").join(prints, "id").select(
        "id", "n", "print", "next_print",
        F.concat(F.expr("left(text, int(n - n div 3))"), F.col("start")).alias("edited"))
    seen = edited.withColumn("edited_print", fingerprint("edited"))
    return seen.select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        printed(F.col("print")).alias("fingerprint"), printed(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"))
