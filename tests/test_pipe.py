"""The file pipe over real files: catch-up, quarantine, status, and a
continuously triggered run that picks up files as they arrive."""

from __future__ import annotations

import gzip
import os

from wharf.jobs.loads import TRIP_PARSER, trips_table
from wharf.operators.tables import create_table
from wharf.streaming.departures import DEPARTURES_SCHEMA, count_departures, departures
from wharf.streaming.pipe import Pipe

# Made-up trip lines for the test.
GOOD = "300,2024-11-05 10:00:00,2024-11-05 10:05:00,1,A,40.7,-74.0,2,B,40.8,-74.1,7,Day Pass,Customer,1990,1"


def land(path, lines, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    opener = gzip.open if compress else open
    with opener(path, "wt", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")


def test_pipe_catch_up_quarantine_status_and_continuous_run(spark, scratch):
    landing = f"{scratch}/landing"
    land(f"{landing}/2024-11-05/a.csv.gz", [GOOD, "not,a,trip", GOOD], compress=True)
    land(f"{landing}/2024-11-05/b.csv", [GOOD])
    target = trips_table(spark, f"{scratch}/pipe_table")
    pipe = Pipe(spark, landing, target, TRIP_PARSER, f"{scratch}/checkpoint", max_files_per_trigger=1)
    pipe.refresh()
    assert target.read().count() == 3
    assert [(r.file_name, r.line_no) for r in target.rejects().collect()] == [("2024-11-05/a.csv.gz", 2)]
    pipe.refresh()
    assert target.read().count() == 3

    land(f"{landing}/2024-11-06/c.csv", [GOOD, GOOD])
    status = {r.file_name: (r.status, r.rows_loaded, r.rows_rejected) for r in pipe.status().collect()}
    assert status == {
        "2024-11-05/a.csv.gz": ("LOADED", 2, 1),
        "2024-11-05/b.csv": ("LOADED", 1, 0),
        "2024-11-06/c.csv": ("PENDING", 0, 0),
    }

    query = pipe.start({"processingTime": "1 second"})
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert target.read().count() == 5
    assert {r.status for r in pipe.status().collect()} == {"LOADED"}


def test_many_small_files_are_one_batch(spark, scratch):
    landing = f"{scratch}/landing"
    for i in range(120):
        land(f"{landing}/2024-11-05/{i}.csv", [GOOD])
    target = trips_table(spark, f"{scratch}/pipe_table")
    Pipe(spark, landing, target, TRIP_PARSER, f"{scratch}/checkpoint").refresh()
    assert target.read().count() == 120
    assert len(target.loads_paths()) == 1


def test_many_small_files_are_counted_in_one_batch(spark, scratch):
    landing = f"{scratch}/landing"
    for i in range(120):
        land(f"{landing}/2024-11-05/{i}.csv", [GOOD.replace("300", str(300 + i % 60), 1)])
    pipe = Pipe(spark, landing, trips_table(spark, f"{scratch}/pipe_table"), TRIP_PARSER, f"{scratch}/checkpoint")
    table = create_table(spark, f"{scratch}/departures", DEPARTURES_SCHEMA)
    query = count_departures(pipe.stream(), TRIP_PARSER, table, f"{scratch}/departures_checkpoint")
    query.awaitTermination()
    assert [r.departures for r in departures(table).collect()] == [60]
    assert [r.kind for r in table.log()] == ["create", "append"]
