"""Procedures and general-stage jobs compared with reference SQL, plus rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from wharf.jobs import procedures, stage
from wharf.operators.procedures import guard_above, guarded_insert
from wharf.operators.tables import create_table

CASES = [
    (procedures.guarded_insert_calls, procedures.GUARDED_INSERT_CALLS_SQL),
    (procedures.table_row_counts, procedures.TABLE_ROW_COUNTS_SQL),
    (stage.stage_select_positional, stage.STAGE_SELECT_POSITIONAL_SQL),
    (stage.stage_positional_copy, stage.STAGE_POSITIONAL_COPY_SQL),
    (stage.stage_pattern_copy, stage.STAGE_PATTERN_COPY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), duck, sql)


def test_guarded_insert_statuses(spark, scratch):
    target = create_table(spark, f"{scratch}/t", procedures.NUMERIC_SCHEMA)
    calls = spark.createDataFrame(
        [(1, 3.14), (2, 4.0), (3, 6.234), (4, 1e9), (5, None), (6, float("nan")), (7, float("inf")), (8, 5.123456789)],
        "call_id bigint, float_param double",
    )
    out = {r.call_id: r for r in guarded_insert(calls, "float_param", target, guard_above(4.0)).collect()}
    assert out[1].status == "Too Small" and out[2].status == "Too Small"
    assert out[3].status == "Succeeded." and str(out[3].num_col1) == "6.2340000"
    assert out[4].status.startswith("Failed: ") and out[4].num_col1 is None
    assert out[5].status is None
    assert out[6].status == "Too Small"
    assert out[7].status.startswith("Failed: ")
    assert str(out[8].num_col1) == "5.1234568"
    assert sorted(str(r.num_col1) for r in target.read().collect()) == ["5.1234568", "6.2340000"]


def test_unknown_table_name_fails(spark, tables_dir):
    with pytest.raises(KeyError):
        procedures.table_row_counts(spark, tables_dir, ["no_such_table"])


def test_names_match_case_insensitively(spark, tables_dir):
    rows = procedures.table_row_counts(spark, tables_dir, ["BIKE_TRIPS"]).collect()
    assert rows[0].table_name == "BIKE_TRIPS" and rows[0].row_count > 0


def test_json_copy_keeps_arrays_and_nulls_and_rejects_strict_violations(spark, duck, tables_dir):
    loaded = stage.stage_json_copy(spark, tables_dir)
    expected = duck.sql(
        """SELECT count(*) FROM stage_lines s WHERE starts_with(file_path, 'json/') AND json_valid(line)
           AND NOT EXISTS (SELECT 1 FROM json_tree(s.line) t WHERE t.key IS NOT NULL
                           GROUP BY t.parent, t.key HAVING count(*) > 1)"""
    ).fetchall()[0][0]
    assert loaded.count() == expected
    kinds = {r[0] for r in loaded.select(F.expr("schema_of_variant(category)")).collect()}
    assert any(k.startswith("ARRAY") for k in kinds)
