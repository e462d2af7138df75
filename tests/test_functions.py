"""Scalar expressions: CSV fields, strict conversions, time and strict JSON."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wharf.functions import documents, text
from wharf.functions.time import epoch_seconds_to_utc, hour_bucket, iso_text_to_utc, to_local


def one(spark, expr, value=None, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first().x


def test_timestamps(spark):
    cases = {
        "2024-11-05 10:00:00": dt.datetime(2024, 11, 5, 10),
        "2024-11-05 10:00:00.5": dt.datetime(2024, 11, 5, 10, 0, 0, 500000),
        "2024-11-05 10:00:00.123456789": dt.datetime(2024, 11, 5, 10, 0, 0, 123456),
        "2024-11-05 24:00:00.000": dt.datetime(2024, 11, 6),
        "2024-12-31 24:00:00": dt.datetime(2025, 1, 1),
        "2024-11-05 24:00:01": None,
        "2024-11-05 25:00:00": None,
        "2024-02-30 10:00:00": None,
        "2024-11-05T10:00:00": None,
        "": None,
    }
    for raw, expected in cases.items():
        assert one(spark, text.timestamp_or_null(F.col("s")), raw) == expected, raw


def test_numbers_and_dates(spark):
    assert one(spark, text.integer_or_null(F.col("s")), "-12") == -12
    assert one(spark, text.integer_or_null(F.col("s")), "1.0") is None
    assert one(spark, text.integer_or_null(F.col("s")), "99999999999999999999") is None
    assert one(spark, text.double_or_null(F.col("s")), "-74.5e0") == -74.5
    assert one(spark, text.double_or_null(F.col("s")), "NaN") is None
    assert str(one(spark, text.decimal_or_null(F.col("s"), 12, 2), "17.005")) == "17.01"
    assert str(one(spark, text.decimal_or_null(F.col("s"), 12, 2), "-17.005")) == "-17.01"
    assert one(spark, text.decimal_or_null(F.col("s"), 12, 2), "n/a") is None
    assert one(spark, text.date_or_null(F.col("s")), "1996-11-31") is None
    assert one(spark, text.date_or_null(F.col("s")), "1996-11-30") == dt.date(1996, 11, 30)


# Made-up CSV lines for the test; each expected list is the unquoted values.
CSV_CASES = {
    'a,"b,c",,"d ""q"" e",': ["a", "b,c", None, 'd "q" e', None],
    ",x": [None, "x"],
    '""': [""],
    "": [None],
    '" edge "': [" edge "],
}


def test_csv_fields(spark):
    for line, expected in CSV_CASES.items():
        values = text.csv_values(F.col("s"))
        n = one(spark, F.size(values), line)
        got = [one(spark, text.field(values, i), line) for i in range(1, n + 1)]
        assert got == expected, line


def _csv_quote(value):
    if value is None:
        return ""
    if value == "" or any(c in value for c in ',"') or value != value.strip():
        return '"' + value.replace('"', '""') + '"'
    return value


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet='ab ,"x', max_size=6)), min_size=1, max_size=6))
def test_csv_round_trip(spark, values):
    line = ",".join(_csv_quote(v) for v in values)
    parsed = spark.createDataFrame([(line,)], "s string").select(text.csv_values(F.col("s")).alias("v"))
    n = parsed.select(F.size("v")).first()[0]
    row = parsed.select(*[text.field(F.col("v"), i) for i in range(1, n + 1)]).first()
    assert list(row) == values


def test_strict_json(spark):
    # Made-up documents: valid, duplicate key, leading zero, trailing text, truncated, array.
    valid = ['{"a":1}', ' {"a":null} ', "[1,2]", '"x"', "0", '{"a":-0.5}']
    invalid = ['{"a":1,"a":2}', '{"a":010}', '{"a":1} {"b":2}', '{"a":1}]', '{"a":', "", "{'a':1}", "[1,2]x"]
    for doc in valid:
        assert one(spark, documents.is_strict_json(F.col("s")), doc) is True, doc
        assert one(spark, documents.rejection_reason(F.col("s")), doc) is None
    for doc in invalid:
        assert one(spark, documents.is_strict_json(F.col("s")), doc) is False, doc
        assert one(spark, documents.rejection_reason(F.col("s")), doc) is not None


def test_document_paths(spark):
    doc = '{"main":{"temp":"287.5"},"clouds":{"all":52.5},"weather":[],"City":{"id":1},"wind":{"deg":null}}'
    v = documents.parse_strict(F.col("s"))
    assert one(spark, documents.get_double(v, "$.main.temp"), doc) == 287.5
    assert one(spark, documents.get_integer(v, "$.clouds.all"), doc) == 53
    assert one(spark, documents.get_string(v, "$.weather[0].main"), doc) is None
    assert one(spark, documents.get_integer(v, "$.city.id"), doc) is None
    assert one(spark, documents.get_double(v, "$.wind.deg"), doc) is None


def test_time_helpers_ignore_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = dt.datetime(2024, 3, 10, 2, 30)
        assert one(spark, hour_bucket(F.col("s")), ts, "s timestamp_ntz") == dt.datetime(2024, 3, 10, 2)
        assert one(spark, epoch_seconds_to_utc(F.col("s")), 1727758800, "s bigint") == dt.datetime(2024, 10, 1, 5)
        assert one(spark, iso_text_to_utc(F.col("s")), "2024-11-03T05:00:00Z") == dt.datetime(2024, 11, 3, 5)
        assert one(spark, iso_text_to_utc(F.col("s")), "2024-11-03T01:00:00-04:00") == dt.datetime(2024, 11, 3, 5)
        folded = [dt.datetime(2024, 11, 3, 5, 30), dt.datetime(2024, 11, 3, 6, 30)]
        for utc in folded:
            assert one(spark, to_local(F.col("s")), utc, "s timestamp_ntz") == dt.datetime(2024, 11, 3, 1, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_bucket_join(spark):
    from wharf.operators.enrich import bucket_join

    left = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, 10, 5)), (2, dt.datetime(2024, 1, 1, 10, 59)), (3, None), (4, dt.datetime(2024, 1, 1, 12))],
        "id bigint, ts timestamp_ntz",
    )
    right = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 10, 0), "a"), (dt.datetime(2024, 1, 1, 10, 30), "b"), (dt.datetime(2024, 1, 1, 11), "c")],
        "obs timestamp_ntz, w string",
    )
    got = sorted(tuple(r) for r in bucket_join(left, right, "ts", "obs").select("id", "w").collect())
    assert got == [(1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, None), (4, None)]


def test_filter_by_keys(spark):
    from wharf.operators.enrich import filter_by_keys

    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3), ("c", 4)], "k string, v bigint")
    keys = spark.createDataFrame([("a",), ("c",), ("c",), (None,)], "k string")
    kept = sorted((tuple(r) for r in filter_by_keys(rows, keys, "k", True).collect()), key=str)
    dropped = sorted((tuple(r) for r in filter_by_keys(rows, keys, "k", False).collect()), key=str)
    assert kept == [("a", 1), ("a", 1), ("c", 4)]
    assert sorted(dropped, key=str) == sorted([("b", 2), (None, 3)], key=str)


def test_invalid_utf8_is_rejected(spark):
    # Made-up bytes for the test: a JSON document with an invalid UTF-8 byte.
    df = spark.createDataFrame([(bytearray(b'{"a":"\xff"}'),)], "b binary").select(F.col("b").cast("string").alias("s"))
    row = df.select(
        documents.is_strict_json(F.col("s")).alias("ok"), documents.rejection_reason(F.col("s")).alias("why")
    ).first()
    assert row.ok is False and row.why == "invalid UTF-8"
