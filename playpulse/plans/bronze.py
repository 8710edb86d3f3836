"""Landing checks over the bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.sources.bronze import table_name_of
from playpulse.sources.topics import TOPICS


def bronze_row_counts(spark: SparkSession, bronze: DataFrame) -> DataFrame:
    """Rows held per bronze table (duplicates and bad messages included), all
    seven tables listed, ordered by name. Counting is a partial aggregate, so
    only one row per topic and task crosses the shuffle."""
    names = spark.createDataFrame([(t.bronze,) for t in TOPICS], "table_name string")
    counts = (
        bronze.groupBy(table_name_of(F.col("src_topic")).alias("table_name"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return (
        names.join(counts, "table_name", "left")
        .select("table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
        .orderBy("table_name")
    )


def topic_end_offsets(bronze: DataFrame) -> DataFrame:
    """End offset (largest offset + 1), rows and distinct offsets per topic
    partition, to compare landing progress with the topics."""
    return bronze.groupBy("src_topic", "src_partition").agg(
        (F.max("src_offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_distinct("src_offset").alias("distinct_offsets"),
    )


def preview_bronze(bronze: DataFrame, n: int = 1) -> DataFrame:
    """First ``n`` rows of a bronze table in topic order (partition, offset,
    then ingest time and message). A top-k, so each task keeps only ``n``."""
    return bronze.orderBy(
        F.col("src_partition").asc(), F.col("src_offset").asc(),
        F.col("ingested_at").asc(), F.col("data").asc_nulls_first(),
    ).limit(n)
