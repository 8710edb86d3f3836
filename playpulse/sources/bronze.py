"""Reading the bronze tables: one Parquet table per topic, as the loader lands
them (data, ingested_at, src_topic, src_partition, src_offset)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.sources.topics import BY_TOPIC, TOPICS

BRONZE_COLUMNS = ["data", "ingested_at", "src_topic", "src_partition", "src_offset"]
BRONZE_SCHEMA = (
    "data string, ingested_at timestamp, src_topic string, "
    "src_partition int, src_offset bigint"
)


def read_bronze(spark: SparkSession, root: str, raw_table: str) -> DataFrame:
    """One bronze table stored as ``<root>/<raw_table>.parquet``."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(f"{root}/{raw_table}.parquet")


def read_topic(spark: SparkSession, root: str, topic: str) -> DataFrame:
    return read_bronze(spark, root, BY_TOPIC[topic].raw_table)


def read_all_bronze(spark: SparkSession, root: str, topics=None) -> DataFrame:
    """The bronze tables of ``topics`` (default all seven) as one frame."""
    chosen = [BY_TOPIC[t] for t in topics] if topics else list(TOPICS)
    frames = [read_bronze(spark, root, t.raw_table) for t in chosen]
    return reduce(lambda a, b: a.unionByName(b), frames)


def stream_bronze(spark: SparkSession, root: str) -> DataFrame:
    """The bronze tables as one stream, whether each is a file or a folder of files."""
    streams = [spark.readStream.schema(BRONZE_SCHEMA).option("recursiveFileLookup", "true")
               .parquet(f"{root}/{t.raw_table}.parquet") for t in TOPICS]
    return reduce(lambda a, b: a.unionByName(b), streams)


def table_name_of(topic: Column) -> Column:
    """Bronze table name for a topic column; NULL for unknown topics."""
    mapping = F.create_map(*[x for t in TOPICS for x in (F.lit(t.topic), F.lit(t.bronze))])
    return mapping[topic]
