"""From raw documents to a tokenised training mix, in five stages.

Each stage takes ``(spark, docs, root)``, works on all rows that the stage before it
kept, and returns what goes on. ``run`` applies them to the documents of a data folder
and stores every stage's result, so a failure repeats one stage at most. What a stage
stores on the way goes when its result is there.

In every stage null and empty texts are documents like others (all of them are copies of
each other), texts may have any length, rows that repeat an id are decided on one by one,
and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm import exact_dedup, mixing, near_dedup, pieces, toxicity
from playpulse.llm.common import passing_tables, stored


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row in ``_row``, as ids may repeat. It is
    stored, so that all reads of a row see the same one."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()))


def placed(docs: DataFrame) -> DataFrame:
    """``docs`` with the place of each row in its file in ``_row``, which needs no copy;
    tables that don't come from files are numbered."""
    try:
        return docs.withColumn("_row", F.struct("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return numbered(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Removes texts that count as toxic."""
    rows = placed(docs)
    model = toxicity.learn(docs, spark.read.parquet(f"{root}/labels.parquet"))
    rejected = stored(toxicity.score(rows, model, id_col="_row").where("score >= 0.5").select(F.col("doc_id").alias("_row")))
    return rows.join(rejected, "_row", "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one row of each group of equal texts, one with the largest id."""
    rows = placed(docs)
    groups = exact_dedup.duplicate_groups(rows.withColumn("_key", F.struct("doc_id", "_row")), id_col="_key")
    dropped = stored(groups.where("not kept").select("doc_id._row"))
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one row of each group of near copies, one with the smallest id."""
    rows = numbered(docs)
    groups = near_dedup.near_duplicates(rows, id_col="_row").select(F.col("doc_id").alias("_row"), "component_id")
    kept = stored(groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(
        F.min(F.struct("doc_id", "_row")).alias("first")).select("first._row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Draws the mix: documents of sought-after sources repeat, others come in part."""
    rows = numbered(docs)
    _, mixed = mixing.mix(rows, id_col="_row")
    return mixing.mixed_documents(rows, mixed, id_col="_row", length_col="n_chars").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encodes the texts: (doc_id, source, n_pieces, segmentations), best first."""
    rows = docs.select(F.struct("doc_id", "source").alias("row"), "text")
    encoded = pieces.encode(rows, pieces.default_model(), id_col="row")
    return encoded.select("doc_id.doc_id", "doc_id.source", F.size(F.col("segmentations")[0]["ids"]).alias("n_pieces"),
                          "segmentations")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The tokenised mix of ``documents.parquet`` in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        with passing_tables(spark):
            docs = stored(stage(spark, docs, root), keep=True)
    return docs
