"""The whole pipeline on a small corpus made up for the test."""

from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from playpulse.session import scratch_root
from tests.llm.test_operators import documents, prose


def test_pipeline_keeps_one_of_each_clean_text(spark, tmp_path):
    base = [prose(k, 60) for k in range(40)]
    toxic = [f"{prose(k, 30)} vorzkig {prose(k + 1, 30)}" for k in range(100, 140)]
    near = [f"{base[0]} more", base[1].upper(), None, "", base[2]]
    docs = documents(spark, base + toxic + near).withColumn("n_chars", F.length("text").cast("long")).select(
        "doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = docs.where("doc_id < 80").select("doc_id", (F.col("doc_id") >= 40).cast("int").alias("toxic"))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    kept = {r.doc_id for r in docs.collect()}
    # Of equal texts the largest id stays, of near copies the smallest; null and empty are equal.
    assert kept == {*range(40), 81, 84, 83} - {1, 2}
    scratch = Path(scratch_root(spark).removeprefix("file:"))
    before = set(scratch.iterdir())
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert len(set(scratch.iterdir()) - before) == len(corpus_pipeline.STAGES)  # only results stay
    assert {r.doc_id for r in tokens.collect()} <= kept and tokens.where("n_pieces is null").isEmpty()


def test_pipeline_of_an_empty_corpus(spark, tmp_path):
    docs = documents(spark, ["a"]).withColumn("n_chars", F.lit(1).cast("long")).select("doc_id", "text", "lang", "source", "n_chars")
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    docs.limit(0).select("doc_id", F.lit(0).alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
