"""Message validation: which landed rows are JSON, and why others are refused."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.functions.json import is_object_text, parse_complete, string_typed_field
from playpulse.functions.text import strip_ws


def with_parsed(df: DataFrame, col: str = "data", known_valid: bool = False) -> DataFrame:
    """Adds ``_text`` (the stripped message) and ``_doc`` (its VARIANT, NULL
    unless the text is exactly one JSON value). ``known_valid`` saves checking
    texts again that passed before.

    Parsing is the costliest step of the whole job, so it must run once per
    row. Catalyst would otherwise copy the parse into every filter and
    projection that reads ``_doc``; tying the column to the (non-deterministic)
    partition id, which is never negative, stops that inlining at no cost.
    """
    parse = F.try_parse_json if known_valid else parse_complete
    parsed = F.when(F.spark_partition_id() >= 0, parse(F.col("_text")))
    return df.withColumn("_text", strip_ws(F.col(col))).withColumn("_doc", parsed)


def event_id_of(doc: Column) -> Column:
    """Trimmed event_id when it is a JSON string, else NULL."""
    return strip_ws(string_typed_field(doc, "$.event_id"))


def refusal_reason(data: Column, text: Column, doc: Column) -> Column:
    """First reason a landed row cannot become an event; NULL when usable."""
    eid = event_id_of(doc)
    return (
        F.when(data.isNull(), F.lit("null"))
        .when(text == "", F.lit("blank"))
        .when(doc.isNull(), F.lit("malformed"))
        .when(~is_object_text(text), F.lit("not_object"))
        .when(eid.isNull() | (eid == ""), F.lit("no_event_id"))
    )


def valid_json_messages(bronze: DataFrame) -> DataFrame:
    """Rows whose message is one well-formed JSON value (any kind), with the
    message stripped of surrounding white space; repeats stay."""
    return (
        with_parsed(bronze)
        .where(F.col("_doc").isNotNull())
        .select(
            F.col("_text").alias("data"), "ingested_at", "src_topic", "src_partition", "src_offset"
        )
    )


def rejected_messages(bronze: DataFrame) -> DataFrame:
    """Quarantine: every landed row that cannot become a silver event, with
    the first reason that applies. ``data`` is kept as landed."""
    parsed = with_parsed(bronze)
    return (
        parsed.withColumn("reason", refusal_reason(F.col("data"), F.col("_text"), F.col("_doc")))
        .where(F.col("reason").isNotNull())
        .select("src_topic", "src_partition", "src_offset", "ingested_at", "data", "reason")
    )
