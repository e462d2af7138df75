"""External sales table over the order-line files, compared with reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from wharf.jobs import external

CASES = [
    (external.ext_sales_table, external.EXT_SALES_TABLE_SQL),
    (external.ext_sales_table_initial, external.EXT_SALES_TABLE_INITIAL_SQL),
    (external.ext_file_partitions, external.EXT_FILE_PARTITIONS_SQL),
    (external.ext_supplier_daily_totals, external.EXT_SUPPLIER_DAILY_TOTALS_SQL),
    (external.ext_pruned_region_division_totals, external.EXT_PRUNED_REGION_DIVISION_TOTALS_SQL),
    (external.ext_supplier_totals_all_dates, external.EXT_SUPPLIER_TOTALS_ALL_DATES_SQL),
    (external.ext_region_division_daily, external.EXT_REGION_DIVISION_DAILY_SQL),
    (external.ext_orderdate_mismatches, external.EXT_ORDERDATE_MISMATCHES_SQL),
    (external.ext_type_violations, external.EXT_TYPE_VIOLATIONS_SQL),
    (external.supplier_delivery_report, external.SUPPLIER_DELIVERY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), duck, sql)


def test_pruned_rows_are_a_subset_of_the_date_rows(spark, tables_dir):
    table = external.define_sales_table(spark, tables_dir)
    day = table.read(l_orderdate="1996-11-30")
    narrow = table.read(l_orderdate="1996-11-30", l_region=4, l_division=7)
    assert narrow.subtract(day).count() == 0
    assert narrow.count() == day.where("l_region = 4 AND l_division = 7").count()


def test_lines_sent_again_under_another_name_count_once(spark, tables_dir, tmp_path):
    lines = spark.read.parquet(f"{tables_dir}/ext_order_lines.parquet")
    again = lines.withColumn("file_path", F.regexp_replace("file_path", "data_", "data_copy_"))
    lines.unionByName(again).write.parquet(f"{tmp_path}/ext_order_lines.parquet")
    once, twice = (sorted(external.supplier_delivery_report(spark, folder).collect(), key=str) for folder in (tables_dir, str(tmp_path)))
    assert once == twice


def test_a_table_of_lines_is_read_in_one_scan(spark, tables_dir):
    plan = external.ext_pruned_region_division_totals(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[0].count("FileScan") == 1 and "Join" not in plan
