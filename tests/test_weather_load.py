"""The weather load checked against a plain-Python brute force: strict JSON
with the standard library, and local time with zoneinfo."""

from __future__ import annotations

import datetime as dt
import json
import re
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from wharf.jobs import inputs, weather

NEW_YORK = ZoneInfo("America/New_York")


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _no_constants(name):
    raise ValueError(f"not JSON: {name}")


def strict(doc: str):
    """The parsed document, or None when it is not exactly one strict JSON value."""
    try:
        return json.loads(doc, object_pairs_hook=_no_duplicates, parse_constant=_no_constants)
    except ValueError:
        return None


def local_time(document):
    value = document.get("time") if isinstance(document, dict) else None
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, int | float):
        utc = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=value)
    elif isinstance(value, str) and re.fullmatch(r"[0-9]+([.][0-9]+)?", value):
        utc = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=float(value))
    elif isinstance(value, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z", value):
        utc = dt.datetime.strptime(value, "%Y-%m-%dT%H:%M:%SZ")
    else:
        return None
    return utc.replace(tzinfo=dt.timezone.utc).astimezone(NEW_YORK).replace(tzinfo=None)


def test_weather_load_matches_brute_force(spark, tables_dir):
    raw = inputs.weather_stage(spark, tables_dir).select("file_name", "line_no", "line").collect()
    expected = {}
    for r in raw:
        parsed = strict(r.line)
        if parsed is not None:
            expected[(r.file_name, r.line_no)] = (parsed, local_time(parsed))
    loaded = weather.documents(spark, tables_dir).select(
        "file_name", "line_no", F.to_json("v").alias("v"), "t"
    ).collect()
    got = {(r.file_name, r.line_no): (json.loads(r.v), r.t) for r in loaded}
    assert got.keys() == expected.keys()
    for key, (document, local) in expected.items():
        assert got[key][0] == document, key
        assert got[key][1] == local, key
    table = weather.weather_bulk_load(spark, tables_dir)
    assert table.count() == len(expected)


def _numbers_as_floats(value):
    """The same JSON value with every number as a float (the variant keeps
    a number's value, not how it was written: 0.0 reads back as 0)."""
    if isinstance(value, dict):
        return {k: _numbers_as_floats(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_numbers_as_floats(v) for v in value]
    if isinstance(value, int | float) and not isinstance(value, bool):
        return float(value)
    return value


def _canonical(value) -> str:
    return json.dumps(_numbers_as_floats(value), sort_keys=True)


def test_stage_json_copy_matches_brute_force(spark, tables_dir):
    from wharf.jobs import stage

    raw = inputs.general_stage(spark, tables_dir).where(F.col("file_name").startswith("json/")).collect()
    parsed = [strict(r.line) for r in raw]
    expected = sorted(_canonical(doc) for doc, r in zip(parsed, raw) if doc is not None or r.line.strip() == "null")
    loaded = stage.stage_json_copy(spark, tables_dir).select(F.to_json("category").alias("c")).collect()
    got = sorted(_canonical(json.loads(r.c)) for r in loaded)
    assert got == expected


def test_weather_rejects_are_exactly_the_lines_strict_json_refuses(spark, tables_dir):
    raw = inputs.weather_stage(spark, tables_dir).select("file_name", "line_no", "line").collect()
    refused = {(r.file_name, r.line_no) for r in raw if strict(r.line) is None}
    rejects = weather.weather_load_rejects(spark, tables_dir).collect()
    assert {(r.file_name, r.line_no) for r in rejects} == refused
    assert all(r.reason for r in rejects)
