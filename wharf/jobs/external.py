"""Order-line files read in place as an external sales table, and reports on it.

Files sit under ``external_table/YYYY/MM/DD/data_R_D_*.csv``: characters 16-25
of the relative path hold the order date, character 32 a region digit and
character 34 a division digit. The table declares 16 positional fields plus
the path date; region and division are added later, rewriting nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.jobs import inputs
from wharf.operators.external import ExternalTable, FieldColumn, PathColumn, lines_from_table
from wharf.workspace import run_dir

PRICE = T.DecimalType(12, 2)

# The 16 positional fields of an order line and their declared types/lengths.
SALES_FIELDS = [
    FieldColumn("l_orderkey", 1, T.LongType()),
    FieldColumn("l_productkey", 2, T.LongType()),
    FieldColumn("l_suppkey", 3, T.LongType()),
    FieldColumn("l_linenumber", 4, T.LongType()),
    FieldColumn("l_quantity", 5, PRICE),
    FieldColumn("l_extendedprice", 6, PRICE),
    FieldColumn("l_discount", 7, PRICE),
    FieldColumn("l_tax", 8, PRICE),
    FieldColumn("l_returnflag", 9, T.StringType(), 1),
    FieldColumn("l_linestatus", 10, T.StringType(), 1),
    FieldColumn("l_orderdate1", 11, T.DateType()),
    FieldColumn("l_commitdate", 12, T.DateType()),
    FieldColumn("l_receiptdate", 13, T.DateType()),
    FieldColumn("l_shipinstruct", 14, T.StringType(), 25),
    FieldColumn("l_shipmode", 15, T.StringType(), 10),
    FieldColumn("l_comment", 16, T.StringType(), 44),
]
ORDER_DATE = PathColumn("l_orderdate", 16, 10, T.DateType(), "yyyy/MM/dd")
REGION = PathColumn("l_region", 32, 1, T.LongType())
DIVISION = PathColumn("l_division", 34, 1, T.LongType())

INITIAL_ORDER = [f.name for f in SALES_FIELDS[:11]] + ["l_orderdate"] + [f.name for f in SALES_FIELDS[11:]]
REPORT_DATE = "1996-11-30"


def define_sales_table(spark: SparkSession, tables_dir: str, with_region_division: bool = True) -> ExternalTable:
    """Define the sales external table over the order-line files and refresh it once."""
    table = ExternalTable(
        spark=spark,
        source=lines_from_table(inputs.order_line_stage(spark, tables_dir)),
        fields=list(SALES_FIELDS),
        path_columns=[ORDER_DATE],
        order=list(INITIAL_ORDER),
        index_root=f"{run_dir(spark, 'ext_sales')}/file_index",
    )
    table.refresh()
    if with_region_division:
        table.add_path_column(REGION)
        table.add_path_column(DIVISION)
    return table


def supplier_totals(rows: DataFrame) -> DataFrame:
    """Exact quantity total and mean discount per supplier, supplier dropped."""
    return (
        rows.groupBy("l_suppkey")
        .agg(
            F.sum("l_quantity").cast("decimal(38,2)").alias("sum_quantity"),
            F.try_divide(F.sum("l_discount").cast("double"), F.count("l_discount").cast("double")).alias("avg_discount"),
        )
        .drop("l_suppkey")
    )


def ext_sales_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales external table: 16 typed fields plus the order date, region and division from each file's path."""
    return define_sales_table(spark, tables_dir).read()


def ext_sales_table_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales external table as first defined: 16 typed fields and the
    path date, before region and division exist."""
    return define_sales_table(spark, tables_dir, with_region_division=False).read()


def ext_file_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file with the date, region and division its path encodes."""
    files = define_sales_table(spark, tables_dir).file_line_counts()
    path = F.col("file_name")
    return files.select(
        path.alias("file_path"),
        ORDER_DATE.expr(path).alias("l_orderdate"),
        REGION.expr(path).alias("l_region"),
        DIVISION.expr(path).alias("l_division"),
        F.col("n_lines"),
    )


def ext_supplier_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity total and mean discount per supplier for order date
    1996-11-30 (a path-date filter that prunes files)."""
    table = define_sales_table(spark, tables_dir)
    return supplier_totals(table.read(l_orderdate=REPORT_DATE))


def ext_pruned_region_division_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity total and mean discount per supplier for 1996-11-30, region 4
    and division 7, reading only matching files."""
    table = define_sales_table(spark, tables_dir)
    return supplier_totals(table.read(l_orderdate=REPORT_DATE, l_region=4, l_division=7))


def ext_supplier_totals_all_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity total, mean discount and line count per order date and supplier over every file."""
    rows = define_sales_table(spark, tables_dir).read()
    return rows.groupBy("l_orderdate", "l_suppkey").agg(
        F.sum("l_quantity").cast("decimal(38,2)").alias("sum_quantity"),
        F.try_divide(F.sum("l_discount").cast("double"), F.count("l_discount").cast("double")).alias("avg_discount"),
        F.count(F.lit(1)).alias("lines"),
    )


def ext_region_division_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, quantity and extended price per order date, region and division taken from the path."""
    rows = define_sales_table(spark, tables_dir).read()
    return rows.groupBy("l_orderdate", "l_region", "l_division").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("l_quantity").cast("decimal(38,2)").alias("sum_quantity"),
        F.sum("l_extendedprice").cast("decimal(38,2)").alias("sum_extendedprice"),
    )


def ext_orderdate_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose written order date differs from the date their file's path encodes."""
    rows = define_sales_table(spark, tables_dir).read_with_lineage()
    differs = F.col("l_orderdate1").isNotNull() & ~F.col("l_orderdate1").eqNullSafe(F.col("l_orderdate"))
    found = F.struct(F.col("file_name").alias("file_path"), "line_no", "l_orderdate1", "l_orderdate")
    # A generator, since a filter would make Spark parse every line twice.
    return rows.select(F.inline(F.when(differs, F.array(found))))


def ext_type_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that does not fit its declared type or length, and every line with the wrong field count."""
    return (
        define_sales_table(spark, tables_dir)
        .violations()
        .select(F.col("file_name").alias("file_path"), "line_no", "column_name", "raw_value")
    )


def supplier_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often, and by how many days, each supplier's order lines arrive after the committed date, by ship mode.

    Files are sometimes uploaded again under another name, so lines with the same text count once.
    Lines without both dates are left out.
    """
    table = define_sales_table(spark, tables_dir)
    # The digest stands for the line's text, so that the shuffle moves five short columns.
    lines = table.lines().withColumn("digest", F.unhex(F.sha2(F.col("line").cast("binary"), 256)))
    rows = table.typed(lines, keep=("digest",)).select("digest", "l_suppkey", "l_shipmode", "l_commitdate", "l_receiptdate").distinct()
    days = F.date_diff("l_receiptdate", "l_commitdate")
    late = F.when(days > 0, days)
    report = rows.groupBy("l_suppkey", "l_shipmode").agg(
        F.count(days).alias("lines"), F.count(late).alias("late_lines"), F.avg(late).alias("avg_days_late")
    )
    return report.where("lines > 0").select(
        "l_suppkey", "l_shipmode", "lines", "late_lines", (F.col("late_lines") / F.col("lines")).alias("late_share"), "avg_days_late"
    )


# Reference SQL (DuckDB) for the external-table jobs.
def _fields_sql() -> str:
    raw = """regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1)"""
    return (
        f"list_transform({raw}, lambda x: CASE WHEN x = '' THEN NULL "
        """WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') """
        """THEN replace(x[2:-2], '""', '"') ELSE x END)"""
    )


def _typed_sql(x: str, f: FieldColumn) -> str:
    t = f.data_type
    if isinstance(t, T.LongType):
        return f"CASE WHEN regexp_matches({x}, '^[+-]?[0-9]+$') THEN TRY_CAST({x} AS BIGINT) END"
    if isinstance(t, T.DecimalType):
        return (
            f"CASE WHEN regexp_matches({x}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') "
            f"THEN TRY_CAST(round(TRY_CAST({x} AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END"
        )
    if isinstance(t, T.DateType):
        return f"CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({x} AS DATE) END"
    return f"CASE WHEN length({x}) <= {f.max_chars} THEN {x} END"


def _path_sql(c: PathColumn) -> str:
    raw = f"substr(file_path, {c.start}, {c.length})"
    if isinstance(c.data_type, T.DateType):
        return f"CAST(try_strptime({raw}, '%Y/%m/%d') AS DATE)"
    return f"CASE WHEN regexp_matches({raw}, '^[0-9]+$') THEN CAST({raw} AS BIGINT) END"


_SALES_COLUMNS = {f.name: _typed_sql(f"v[{f.position}]", f) for f in SALES_FIELDS}
_SALES_COLUMNS.update({c.name: _path_sql(c) for c in (ORDER_DATE, REGION, DIVISION)})
_FULL_ORDER = INITIAL_ORDER + ["l_region", "l_division"]

SALES_ROWS_SQL = f"""
SELECT file_path, line_no, line, v, {', '.join(f'{_SALES_COLUMNS[n]} AS {n}' for n in _FULL_ORDER)}
FROM (SELECT file_path, line_no, line, {_fields_sql()} AS v FROM ext_order_lines)
"""

EXT_SALES_TABLE_SQL = f"SELECT {', '.join(_FULL_ORDER)} FROM ({SALES_ROWS_SQL})"
EXT_SALES_TABLE_INITIAL_SQL = f"SELECT {', '.join(INITIAL_ORDER)} FROM ({SALES_ROWS_SQL})"

EXT_FILE_PARTITIONS_SQL = f"""
SELECT file_path, {_path_sql(ORDER_DATE)} AS l_orderdate, {_path_sql(REGION)} AS l_region,
       {_path_sql(DIVISION)} AS l_division, count(*) AS n_lines
FROM ext_order_lines GROUP BY file_path
"""

EXT_SUPPLIER_DAILY_TOTALS_SQL = f"""
SELECT CAST(sum(l_quantity) AS DECIMAL(38,2)) AS sum_quantity, CAST(avg(l_discount) AS DOUBLE) AS avg_discount
FROM ({SALES_ROWS_SQL}) WHERE l_orderdate = DATE '1996-11-30' GROUP BY l_suppkey
"""

EXT_PRUNED_REGION_DIVISION_TOTALS_SQL = f"""
SELECT CAST(sum(l_quantity) AS DECIMAL(38,2)) AS sum_quantity, CAST(avg(l_discount) AS DOUBLE) AS avg_discount
FROM ({SALES_ROWS_SQL})
WHERE l_orderdate = DATE '1996-11-30' AND l_region = 4 AND l_division = 7 GROUP BY l_suppkey
"""

EXT_SUPPLIER_TOTALS_ALL_DATES_SQL = f"""
SELECT l_orderdate, l_suppkey, CAST(sum(l_quantity) AS DECIMAL(38,2)) AS sum_quantity,
       CAST(avg(l_discount) AS DOUBLE) AS avg_discount, count(*) AS lines
FROM ({SALES_ROWS_SQL}) GROUP BY 1, 2
"""

EXT_REGION_DIVISION_DAILY_SQL = f"""
SELECT l_orderdate, l_region, l_division, count(*) AS lines,
       CAST(sum(l_quantity) AS DECIMAL(38,2)) AS sum_quantity,
       CAST(sum(l_extendedprice) AS DECIMAL(38,2)) AS sum_extendedprice
FROM ({SALES_ROWS_SQL}) GROUP BY 1, 2, 3
"""

EXT_ORDERDATE_MISMATCHES_SQL = f"""
SELECT file_path, line_no, l_orderdate1, l_orderdate FROM ({SALES_ROWS_SQL})
WHERE l_orderdate1 IS NOT NULL AND l_orderdate1 IS DISTINCT FROM l_orderdate
"""

_CHECKS_SQL = ", ".join(
    f"{{'column_name': '{f.name}', 'raw_value': v[{f.position}], "
    f"'bad': v[{f.position}] IS NOT NULL AND ({_typed_sql(f'v[{f.position}]', f)}) IS NULL}}"
    for f in SALES_FIELDS
)

EXT_TYPE_VIOLATIONS_SQL = f"""
WITH parsed AS (SELECT file_path, line_no, line, {_fields_sql()} AS v FROM ext_order_lines),
checks AS (
    SELECT file_path, line_no,
           CASE WHEN len(v) <> 16 THEN [{{'column_name': '*', 'raw_value': line, 'bad': true}}]
                ELSE list_filter([{_CHECKS_SQL}], lambda s: s.bad) END AS found
    FROM parsed)
SELECT file_path, line_no, s.column_name AS column_name, s.raw_value AS raw_value
FROM (SELECT file_path, line_no, unnest(found) AS s FROM checks)
"""

SUPPLIER_DELIVERY_REPORT_SQL = f"""
SELECT l_suppkey, l_shipmode, count(*) AS lines, count(*) FILTER (l_receiptdate > l_commitdate) AS late_lines,
       count(*) FILTER (l_receiptdate > l_commitdate) / count(*) AS late_share,
       avg(l_receiptdate - l_commitdate) FILTER (l_receiptdate > l_commitdate) AS avg_days_late
FROM (SELECT DISTINCT line, l_suppkey, l_shipmode, l_commitdate, l_receiptdate FROM ({SALES_ROWS_SQL}))
WHERE l_commitdate IS NOT NULL AND l_receiptdate IS NOT NULL GROUP BY 1, 2
"""
