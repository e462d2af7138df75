"""Strict JSON documents as Spark variants, and typed reads of their paths.

A line is accepted only when it is exactly one JSON value under strict
rules: valid UTF-8, no duplicate object keys, no numbers with leading zeros,
no text after the value, nothing truncated. Spark's ``try_parse_json``
enforces the JSON rules but ignores text after the first value, so each
line is parsed inside two wrappers, ``[line]`` and ``{"k":line}``. Both wrappers
parse only when nothing follows the value: after a value an array accepts
only ``,`` or ``]`` and an object only ``,"key":`` or ``}``, and no
continuation satisfies both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wharf.functions.time import epoch_seconds_to_utc, iso_text_to_utc

_LEADING_ZERO = r'[\[:,]\s*-?0[0-9]'


def parse_strict(text: Column) -> Column:
    """The variant of a strictly valid one-value JSON text, else NULL."""
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    return F.when(F.is_valid_utf8(text) & in_array.isNotNull(), F.try_variant_get(in_object, "$.k", "variant"))


def is_strict_json(text: Column) -> Column:
    """True when the text is valid UTF-8 and exactly one strictly valid JSON value."""
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    return F.is_valid_utf8(text) & in_array.isNotNull() & in_object.isNotNull()


def refusal(text: Column) -> Column:
    """Short reason why a text that :func:`parse_strict` refuses is not one strict JSON value."""
    return (
        F.when(text.isNull() | (F.trim(text) == ""), F.lit("empty line"))
        .when(~F.is_valid_utf8(text), F.lit("invalid UTF-8"))
        .when(F.try_parse_json(text).isNotNull(), F.lit("text after the JSON value"))
        .when(text.rlike(_LEADING_ZERO), F.lit("number with a leading zero"))
        .when(F.get_json_object(text, "$").isNotNull(), F.lit("duplicate object key"))
        .otherwise(F.lit("malformed or truncated JSON"))
    )


def rejection_reason(text: Column) -> Column:
    """Short reason why a text is not one strict JSON value (NULL when it is)."""
    return F.when(~F.coalesce(is_strict_json(text), F.lit(False)), refusal(text))


def get_string(doc: Column, path: str) -> Column:
    """Text at a JSON path; numbers and booleans give their JSON text."""
    return F.try_variant_get(doc, path, "string")


def get_double(doc: Column, path: str) -> Column:
    """double at a JSON path; numeric text converts, anything else is NULL."""
    return F.try_variant_get(doc, path, "double")


def get_integer(doc: Column, path: str) -> Column:
    """bigint at a JSON path, a fraction rounded half away from zero."""
    return F.try_variant_get(doc, path, "decimal(38,0)").try_cast("bigint")


def get_typed(doc: Column, path: str, type_name: str) -> Column:
    """Value at a JSON path as ``string``, ``double``, ``bigint`` or ``timestamp_ntz``."""
    if type_name == "string":
        return get_string(doc, path)
    if type_name == "double":
        return get_double(doc, path)
    if type_name in ("bigint", "long", "int", "integer"):
        return get_integer(doc, path)
    if type_name == "timestamp_ntz":
        return document_time_utc(doc, path)
    raise ValueError(f"unsupported document type: {type_name}")


def document_time_utc(doc: Column, path: str = "$.time") -> Column:
    """UTC wall-clock time at a JSON path holding epoch seconds or ISO-8601 text."""
    flag = F.schema_of_variant(F.try_variant_get(doc, path, "variant")) == "BOOLEAN"
    seconds = F.when(~flag, F.try_variant_get(doc, path, "decimal(38,6)"))
    text = F.try_variant_get(doc, path, "string")
    return F.when(seconds.isNotNull(), epoch_seconds_to_utc(seconds)).otherwise(iso_text_to_utc(text))
