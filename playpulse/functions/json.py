"""Parsing event messages and reading typed payload fields.

A message is parsed once into a VARIANT; each field read is a typed lookup on
that binary value, so the hot path stays in generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playpulse.functions.text import strip_ws
from playpulse.functions.time import parse_event_time


def parse_complete(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON value, else NULL.

    ``text`` must already be stripped. The JSON parser stops after the first
    complete value, so completeness is checked by wrapping: ``[text]`` must be
    a one-element array, which rules out trailing text except a closing ``]``;
    when the text holds a ``]`` at all, ``{"k":text}`` must parse too, which
    rules that last case out.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    single = first.isNotNull() & F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    closed = (F.instr(text, "]") == 0) | F.try_parse_json(
        F.concat(F.lit('{"k":'), text, F.lit("}"))
    ).isNotNull()
    return F.when(single & closed, first)


def is_object_text(text: Column) -> Column:
    """True when stripped, valid JSON text is an object."""
    return F.startswith(text, F.lit("{"))


def raw_json(v: Column, path: str) -> Column:
    """The field as JSON text (``null`` for JSON null); NULL when absent."""
    return F.to_json(F.try_variant_get(v, path, "variant"))


def text_field(v: Column, path: str) -> Column:
    """A string field exactly as sent; NULL when absent or JSON null."""
    return F.try_variant_get(v, path, "string")


def spelled_field(text: Column, v: Column, name: str) -> Column:
    """A field of the object ``text``, parsed as ``v``, as text; numbers keep the spelling that
    they have in ``text``, which parsing loses (``1e3``, ``1.50``)."""
    value = text_field(v, f"$.{name}")
    numbers = F.regexp_extract_all(text, F.lit(rf'"{name}"\s*:\s*(-?[0-9][-+.0-9eE]*)'), F.lit(1))
    same = F.filter(numbers, lambda n: n.try_cast("double") == value.try_cast("double"))
    is_number = F.rlike(raw_json(v, f"$.{name}"), F.lit("^[-0-9]"))
    return F.when(is_number, F.coalesce(F.try_element_at(same, F.lit(-1)), value)).otherwise(value)


def trimmed_field(v: Column, path: str) -> Column:
    """A string field with surrounding white space removed."""
    return strip_ws(text_field(v, path))


def string_typed_field(v: Column, path: str) -> Column:
    """The field's text only when the JSON value is a string, else NULL."""
    return F.when(F.startswith(raw_json(v, path), F.lit('"')), text_field(v, path))


def number_field(v: Column, path: str) -> Column:
    """A whole number from a JSON number or a string holding one.

    Rounds half away from zero; booleans, junk, absent fields and numbers beyond
    64 bits give NULL.
    """
    as_dec = strip_ws(text_field(v, path)).try_cast("decimal(38,18)")
    return F.round(as_dec, 0).try_cast("bigint")


def boolean_field(v: Column, path: str) -> Column:
    """JSON true/false only; strings such as ``"true"`` give NULL."""
    j = raw_json(v, path)
    return F.when(j == "true", F.lit(True)).when(j == "false", F.lit(False))


def time_field(v: Column, path: str) -> Column:
    """An event time read from a JSON string (see ``parse_event_time``)."""
    return parse_event_time(string_typed_field(v, path))


def json_text_field(v: Column, path: str) -> Column:
    """A nested value re-serialised as JSON text; NULL when absent or null."""
    j = raw_json(v, path)
    return F.when(j != "null", j)
