"""Files whose records run over several lines, against plain Python."""

from __future__ import annotations

import json

import pytest

from tests.compare import normalise, spark_rows
from wharf.jobs import inputs, loads, stations
from wharf.jobs.loads import TRIP_PARSER
from wharf.operators.loading import copy_into, valid_rows
from wharf.plans.stations import STATUS_SCHEMA, parse_status, shortage_time, station_reports
from wharf.plans.trips import TRIP_COLUMNS
from wharf.sources.records import csv_records, files_from_storage, files_from_table, record_parser


def split_records(content: str) -> list[str]:
    """Records end at line breaks outside quotes."""
    records, record, quoted = [], "", False
    for i, ch in enumerate(content):
        quoted ^= ch == '"'
        if ch == "\n" and not quoted:
            records.append(record.removesuffix("\r"))
            record = ""
        else:
            record += ch
    return records + [record] * (record != "")


def records_of(spark, *contents):
    files = spark.createDataFrame([(f"f{i}", c) for i, c in enumerate(contents)], "file_path string, content string")
    return csv_records(files_from_table(files))


@pytest.mark.parametrize(
    "content",
    ["", "\n", "a", "a\n", "a\r\nb", "a\n\nb\n\n", 'a,"x\ny""\r\n",b\r\nc\n', 'a\n"never\nclosed\n', "a\rb\nc\r", '"a"\n"b"', 'x"y\nz"\n'],
)
def test_records_end_outside_quotes(spark, content):
    rows = records_of(spark, content).orderBy("line_no").collect()
    assert [r.line for r in rows] == split_records(content)
    assert [r.line_no for r in rows] == list(range(1, len(rows) + 1))


def test_long_files_are_split_in_one_pass(spark):
    content = 'a,"b\n""c"""\n' * 200_000 + '"' + "\n" * 500_000
    assert records_of(spark, content, None).count() == 200_001


def test_export_load(spark, tables_dir):
    """Records equal to lines of their own load alike; the others are split by plain Python."""
    files = inputs.read_table(spark, tables_dir, "trip_export_files").collect()
    records = [(f.file_path, i, r, None) for f in files for i, r in enumerate(split_records(f.content), 1) if r.count('"') % 2 == 0]
    lines = spark.createDataFrame(records, "file_name string, line_no long, line string, staged_at timestamp_ntz")
    expected = valid_rows(TRIP_PARSER(lines), ["file_name", "line_no", *TRIP_COLUMNS])
    loaded = loads.trip_export_load(spark, tables_dir)
    assert loaded.columns == ["file_path", "record_no", *TRIP_COLUMNS]
    assert normalise(spark_rows(loaded)) == normalise(spark_rows(expected))
    assert loaded.where("start_station_name like '%\n%' or end_station_name like '%\n%' or name like '%\n%'").count() > 0


def test_cut_off_records_are_quarantined_and_files_load_once(spark, scratch):
    fields = ["60", "2024-10-01 10:00:00", "2024-10-01 10:01:00", "1", '"A\nB"', "1.5", "2.5", "2", "C", "1", "2", "9", "Day", "Customer", "", "0"]
    good, line_end = ",".join(fields), "\r\n"
    number_with_break = good.replace("60", '"60\n"', 1)
    cut_off = good.replace('"A\nB"', '"A')
    folder = f"{scratch}/files"
    # The file breaks off inside a quoted field.
    files = spark.createDataFrame([(line_end.join([good, number_with_break, cut_off]),)], "value string")
    files.write.option("lineSep", "\n").text(folder)
    table = loads.trips_table(spark, f"{scratch}/trips")
    for _ in range(2):
        copy_into(table, csv_records(files_from_storage(spark, folder)), record_parser(TRIP_PARSER))
    assert [(r._line_no, r.start_station_name) for r in table.read_loaded().collect()] == [(1, "A\nB")]
    reasons = {r.line_no: r.reason for r in table.rejects().collect()}
    assert reasons == {2: "field 1 (tripduration) is not a valid bigint", 3: "a quote is never closed"}


def strict(text: str):
    """The document, or None if it is cut off or repeats a key."""

    def unique(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        return json.loads(text, object_pairs_hook=unique)
    except ValueError:
        return None


def whole(value):
    return int(value) if value is not None else None


def test_status_load(spark, tables_dir):
    expected = []
    for f in inputs.read_table(spark, tables_dir, "station_status_files").collect():
        for s in ((strict(f.content) or {}).get("data") or {}).get("stations") or []:
            counts = [whole(s.get(k)) for k in ("station_id", "bikes_available", "docks_available")]
            expected.append((f.file_path, *counts, s.get("is_renting")))
    loaded = stations.station_status_load(spark, tables_dir)
    assert expected and normalise(spark_rows(loaded.drop("observed_at"))) == normalise(expected)
    assert loaded.columns[:3] == ["file_path", "observed_at", "station_id"]


def test_status_values_of_the_wrong_type(spark, scratch):
    station = '{"station_id": "7", "bikes_available": true, "docks_available": "x", "is_renting": "true", "Station_id": 1}'
    documents = [
        '\n{"last_updated": 1730610000,\n "data": {"stations": [' + station + ", null]}}\n",
        '{"last_updated": "1730610000", "data": {"stations": []}}',
        '{"data": {"stations": 5}}',
        '{"data": {}} {}',
    ]
    files = files_from_table(spark.createDataFrame([(str(i), d) for i, d in enumerate(documents)], "file_path string, content string"))
    parsed = {r.file_name: r for r in parse_status(files).collect()}
    assert [tuple(r) for r in parsed["0"].reports] == [(7, None, None, None), (None, None, None, None)]
    assert str(parsed["0"].reported_at) == str(parsed["1"].reported_at) == "2024-11-03 05:00:00"
    assert [parsed[k]._reason is None for k in "0123"] == [True, True, True, False]
    reports = station_reports(parse_status(files).select(*STATUS_SCHEMA.fieldNames()))
    assert reports.count() == 2


def plain_shortages(reports):
    """Walk through each station's reports in order of time."""
    unknown = float("inf")
    stations_seen: dict = {}
    for station, at, bikes, docks in reports:
        if station is not None and at is not None:
            key = (unknown if bikes is None else bikes, unknown if docks is None else docks)
            times = stations_seen.setdefault(station, {})
            times[at] = min(times.get(at, key), key)
    for station, times in stations_seen.items():
        order = sorted(times)
        empty = full = stretch = longest = 0
        for at, until in zip(order, order[1:]):
            seconds = int((until - at).total_seconds())
            bikes, docks = times[at]
            stretch = stretch + seconds if bikes == 0 else 0
            empty, full = empty + seconds * (bikes == 0), full + seconds * (docks == 0)
            longest = max(longest, stretch)
        yield station, int((order[-1] - order[0]).total_seconds()), empty, full, longest


def test_shortage_time(spark, tables_dir):
    status = parse_status(inputs.status_files(spark, tables_dir)).where("_reason is null").select(*STATUS_SCHEMA.fieldNames())
    reports = station_reports(status)
    rows = reports.select("station_id", "reported_at", "bikes_available", "docks_available").collect()
    expected = list(plain_shortages(rows))
    assert any(r[4] for r in expected)
    assert normalise(spark_rows(stations.station_shortage_time(spark, tables_dir))) == normalise(expected)
    assert normalise(spark_rows(shortage_time(reports.union(reports)))) == normalise(expected)
