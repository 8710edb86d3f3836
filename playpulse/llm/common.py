"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.session import scratch_root

#: ASCII white space: the bytes that end a word or pad a line.
SPACE = "\x20\x09-\x0d"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def small_batches(spark: SparkSession) -> None:
    """Lets Python workers take a few MB of rows at a time, unless the session says how many.
    Spark's own limit counts rows, and ten thousand long texts need much memory."""
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(4 << 20))


def free_shuffles(spark: SparkSession) -> None:
    """Lets a query's shuffle files go when it ends. An operator of many steps reads stored
    tables from there on, and would otherwise fill the executors' disks."""
    spark.conf.set(FREE_SHUFFLES, "true")


#: Folders that ``stored`` wrote in the innermost ``passing_tables`` block.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that ``stored`` writes inside the block when it ends, except those
    to be kept. Nothing that is still to be read may depend on them."""
    made: list[str] = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, keep: bool = False) -> DataFrame:
    """Writes ``df`` under the shared scratch folder and reads it back.

    Later steps start from the files, so a lost executor repeats only its own
    reads, and Spark plans joins from the measured size of the table. ``keep`` lets the
    table outlive a block of ``passing_tables``.
    """
    spark = df.sparkSession
    small_batches(spark)
    free_shuffles(spark)
    path = f"{scratch_root(spark)}/stored-{uuid.uuid4().hex}"
    if not keep and _passing.get() is not None:
        _passing.get().append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, all other letters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def in_training_fold(doc_id: Column, folds: int = 5) -> Column:
    """False for the rows held out from learning: crc32 of the id's text
    divisible by ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds != 0


def sample_per_class(rows: DataFrame, label: str, id_col: str, size: int) -> DataFrame:
    """At most ``size`` rows of each label, picked by a hash of the id, so reruns agree.

    A first cut by the hash leaves about twice as many rows of each label, so that
    only those are shuffled and ranked.
    """
    span = 1 << 30
    share = rows.groupBy(label).agg((F.lit(2.0 * size * span) / F.count(F.lit(1))).alias("_cut"))
    near = rows.join(share, label).where(F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(span)) < F.col("_cut"))
    order = Window.partitionBy(label).orderBy(F.xxhash64(id_col), id_col)
    return near.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= size).drop("_rank", "_cut")


def text_blocks(texts: list, size: int, overlap: int = 0) -> Iterator[list[tuple]]:
    """Deals a list of texts into blocks of about ``size`` characters, to bound memory.

    Yields lists of (index in ``texts``, piece). Only texts longer than ``size`` are cut,
    always at the same places; each further piece begins with the last ``overlap``
    characters of the one before. Empty texts are left out.
    """
    block, used = [], 0
    for i, text in enumerate(texts):
        for start in range(0, len(text), size):
            if block and (start or used + len(text) > size):
                yield block
                block, used = [], 0
            block.append((i, text[max(0, start - overlap):start + size]))
            used += len(block[-1][1])
    if block:
        yield block
