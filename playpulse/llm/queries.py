"""The corpus operators applied to whole tables of a data folder.

Every query takes ``(spark, root)``, where ``root`` holds ``documents.parquet``,
``pages.parquet``, ``labels.parquet`` and ``embeddings.parquet``, and returns one row per
document or page, or one per vector and component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm import (
    exact_dedup, fill_in_middle, language_id, line_dedup, mixing, near_dedup, pieces, surrogates, syncmers,
    token_counts, toxicity, url_filter, whitening,
)
from playpulse.llm.common import in_training_fold, small_batches

#: Tokens that a model takes at a time.
CONTEXT_TOKENS = 1024


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which row of each group of equal texts stays."""
    return exact_dedup.duplicate_groups(table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every text, learned from four fifths of the documents."""
    docs = table(spark, root, "documents")
    learned = in_training_fold(F.col("doc_id"))
    model = language_id.learn(docs.where(learned))
    return language_id.identify(docs, model).select(
        "doc_id", (~in_training_fold(F.col("doc_id"))).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every text is, learned from four fifths of the labelled documents."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = toxicity.learn(docs, labels.where(in_training_fold(F.col("doc_id"))))
    return toxicity.score(docs, model).select(
        "doc_id", (~in_training_fold(F.col("doc_id"))).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix with weights 1, 2, 3 takes of every document."""
    return mixing.taken_words(*mixing.mix(table(spark, root, "documents")))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are connected by near-equal sets of five-word shingles."""
    return near_dedup.near_duplicates(table(spark, root, "documents"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Encodes every text and decodes it again: the number of pieces, the scores of the
    best and the second segmentation, a hash of the best one's ids and the SHA-256 of
    the text that the second one spells."""
    model = pieces.default_model()
    encoded = pieces.encode(table(spark, root, "documents"), model)
    best, last = F.col("segmentations")[0], F.element_at("segmentations", -1)
    digest = encoded.select("doc_id", F.size(best["ids"]).alias("n_pieces"), best["score"].alias("best_score"),
                            F.when(F.size("segmentations") > 1, last["score"]).alias("second_score"),
                            F.xxhash64(best["ids"]).alias("ids_hash"), last["ids"].alias("ids"))
    return pieces.decode(digest, model, "ids").withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """How far every text's fingerprint resembles that of an edited text and of the next."""
    return syncmers.compare_with_edits(table(spark, root, "documents"))


def line_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """How many lines every document loses because others hold them too."""
    docs = table(spark, root, "documents")
    cleaned = line_dedup.drop_repeated_lines(docs, line_dedup.build_index(docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed, by rules and by what path templates learn."""
    return url_filter.judge(table(spark, root, "pages"))


def private_data_replaced(spark: SparkSession, root: str) -> DataFrame:
    """Every text with surrogates for the personal data and secrets found in it."""
    return surrogates.replace_entities(table(spark, root, "documents"), key="documents")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens every text has, and whether they exceed a model's context."""
    counted = token_counts.count_tokens(table(spark, root, "documents"), token_counts.default_rules())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def documents_to_fill(spark: SparkSession, root: str) -> DataFrame:
    """Every text rearranged for filling in the middle, and restored from that: hashes of both."""
    cut = fill_in_middle.fill_in_middle(table(spark, root, "documents"))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the principal components of all, with equal variance on each."""
    return whitening.whitened_components(table(spark, root, "embeddings"))
