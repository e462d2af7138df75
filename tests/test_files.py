"""Stages over real files: line numbers across splits, patterns, gzip,
file pruning in external tables, and plain-table changes."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.jobs.loads import TRIP_PARSER, trips_table
from wharf.operators.external import ExternalTable, FieldColumn, PathColumn, lines_from_files
from wharf.operators.loading import copy_into
from wharf.operators.tables import create_table
from wharf.sources.stage import list_objects, stage_from_files

# Made-up trip lines for the test.
GOOD = "300,2024-11-05 10:00:00,2024-11-05 10:05:00,1,A,40.7,-74.0,2,B,40.8,-74.1,7,Day Pass,Customer,1990,1"


def write(path, lines, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    opener = gzip.open if compress else open
    with opener(path, "wt", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")


def test_line_numbers_survive_file_splits(spark, scratch):
    lines = [f"line {i:05d} " + "x" * 40 for i in range(1, 3001)]
    write(f"{scratch}/stage/big.txt", lines)
    write(f"{scratch}/stage/sub/small.txt.gz", ["a", "b", "c"], compress=True)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        stage = stage_from_files(spark, f"{scratch}/stage")
        assert stage.rdd.getNumPartitions() > 3
        rows = {(r.file_name, r.line_no): r.line for r in stage.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == 3003
    assert all(rows[("big.txt", i)] == lines[i - 1] for i in range(1, 3001))
    assert [rows[("sub/small.txt.gz", i)] for i in (1, 2, 3)] == ["a", "b", "c"]


def test_copy_from_files_with_pattern_and_quarantine(spark, scratch):
    write(f"{scratch}/stage/csv/2024/a.csv.gz", [GOOD, "bad,line", GOOD], compress=True)
    write(f"{scratch}/stage/csv/2024/b.csv", [GOOD])
    write(f"{scratch}/stage/c.csv.gz", [GOOD], compress=True)
    stage = stage_from_files(spark, f"{scratch}/stage", pattern=r".*/.*/.*[.]csv[.]gz")
    table = trips_table(spark, f"{scratch}/trips")
    copy_into(table, stage, TRIP_PARSER)
    assert table.read().count() == 2
    rejects = table.rejects().collect()
    assert [(r.file_name, r.line_no) for r in rejects] == [("csv/2024/a.csv.gz", 2)]
    copy_into(table, stage, TRIP_PARSER)
    assert table.read().count() == 2
    names = sorted(r.file_name for r in list_objects(spark, f"{scratch}/stage").collect())
    assert names == ["c.csv.gz", "csv/2024/a.csv.gz", "csv/2024/b.csv"]


def text_files_read(spark, df) -> list[int]:
    """numFiles of every text-file scan in the plan that ran ``df``."""
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df.collect()
        counts = []

        def walk(node):
            if node.nodeName().startswith("Scan text") and node.metrics().contains("numFiles"):
                counts.append(node.metrics().apply("numFiles").value())
            children = node.children()
            for i in range(children.size()):
                walk(children.apply(i))

        walk(df._jdf.queryExecution().executedPlan())
        return counts
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)


def test_external_table_over_files_prunes_by_path(spark, scratch):
    for day in ("01", "02"):
        for region in ("1", "2"):
            write(f"{scratch}/ext/sales/1996/11/{day}/data_{region}.csv", [f"{day}{region},1.50", f"{day}{region},2.25"])
    table = ExternalTable(
        spark=spark,
        source=lines_from_files(spark, f"{scratch}/ext"),
        fields=[FieldColumn("k", 1, T.LongType()), FieldColumn("q", 2, T.DecimalType(12, 2))],
        path_columns=[PathColumn("d", 7, 10, T.DateType()), PathColumn("r", 23, 1, T.LongType())],
        order=["k", "q", "d", "r"],
        index_root=f"{scratch}/index",
    )
    table.refresh()
    assert table.read().count() == 8
    narrow = table.read(d="1996-11-02", r=2)
    assert sorted(r.k for r in narrow.collect()) == [22, 22]
    counts = text_files_read(spark, table.read(d="1996-11-02", r=2).select("k"))
    assert counts and all(c == 1 for c in counts), counts
    write(f"{scratch}/ext/sales/1996/11/03/data_1.csv", ["31,1.00"])
    assert table.read().count() == 8
    table.refresh()
    assert table.read().count() == 9


def test_plain_table_delete_insert_and_truncate(spark, scratch):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    table = create_table(spark, f"{scratch}/t", schema)
    table.insert_values(["k", "v"], [(1, "a"), (2, None), (None, "c"), (1, "a")])
    table.insert_values(["v"], [("only v",)])
    table.delete_where(F.col("k") == 1)
    assert sorted(str(tuple(r)) for r in table.read().collect()) == sorted(
        map(str, [(2, None), (None, "c"), (None, "only v")])
    )
    table.truncate()
    assert table.read().count() == 0
    assert [f.name for f in table.read().schema.fields] == ["k", "v"]


def test_declared_lengths_and_types_are_enforced_on_write(spark, scratch):
    import pytest

    schema = T.StructType([T.StructField("flag", T.StringType()), T.StructField("n", T.LongType())])
    table = create_table(spark, f"{scratch}/limits", schema, max_chars={"flag": 1})
    table.insert_values(["flag", "n"], [("A", 1)])
    with pytest.raises(Exception):
        table.insert_values(["flag"], [("NR",)])
    with pytest.raises(Exception):
        table.append(spark.createDataFrame([("B", "not a number")], "flag string, n string"))
    assert [tuple(r) for r in table.read().collect()] == [("A", 1)]


def test_filtered_reads_find_files_in_any_folder(spark, scratch):
    write(f"{scratch}/ext/sales/1996/11/02/data_1.csv", ["1,1.50"])
    write(f"{scratch}/ext/store/1996/11/02/data_1.csv", ["2,1.50"])
    table = ExternalTable(
        spark=spark,
        source=lines_from_files(spark, f"{scratch}/ext"),
        fields=[FieldColumn("k", 1, T.LongType())],
        path_columns=[PathColumn("d", 7, 10, T.DateType())],
        order=["k", "d"],
        index_root=f"{scratch}/index",
    )
    table.refresh()
    assert sorted(r.k for r in table.read(d="1996-11-02").collect()) == sorted(r.k for r in table.read().collect()) == [1, 2]


def test_copy_files_into_reads_only_pending_files(spark, scratch):
    from wharf.operators.loading import copy_files_into

    write(f"{scratch}/drop/2024/a.csv", [GOOD, GOOD])
    write(f"{scratch}/drop/2024/b.csv.gz", [GOOD, "bad"], compress=True)
    write(f"{scratch}/drop/readme.txt", ["not a trip file"])
    table = trips_table(spark, f"{scratch}/trips2")
    first = copy_files_into(table, f"{scratch}/drop", TRIP_PARSER, pattern=r".*[.]csv([.]gz)?")
    assert sorted(r.file_name for r in first.report.collect()) == ["2024/a.csv", "2024/b.csv.gz"]
    assert table.read().count() == 3
    assert [(r.file_name, r.line_no) for r in table.rejects().collect()] == [("2024/b.csv.gz", 2)]
    again = copy_files_into(table, f"{scratch}/drop", TRIP_PARSER, pattern=r".*[.]csv([.]gz)?")
    assert again.report.count() == 0 and table.read().count() == 3
    write(f"{scratch}/drop/2025/c.csv", [GOOD])
    copy_files_into(table, f"{scratch}/drop", TRIP_PARSER, pattern=r".*[.]csv([.]gz)?")
    assert table.read().count() == 4
    copy_files_into(table, f"{scratch}/drop", TRIP_PARSER, pattern=r".*[.]csv([.]gz)?", force=True)
    assert table.read().count() == 8


def test_path_numbers_with_leading_zeros(spark, scratch):
    """A filter for 7 finds the files under 07/, at the start of the path too."""
    for region in ("07", "17", "70"):
        write(f"{scratch}/numbered/{region}/a.csv", [region])
    fields, region = [FieldColumn("k", 1, T.LongType())], PathColumn("region", 1, 2, T.LongType())
    source = lines_from_files(spark, f"{scratch}/numbered")
    table = ExternalTable(spark, source, fields, [region], ["region", "k"], f"{scratch}/index")
    table.refresh()
    assert [tuple(r) for r in table.read(region=7).collect()] == [(7, 7)]
