"""Order-insensitive comparison of a Spark result with reference rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if value is pd.NaT:
        return None
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _sort_key(value):
    if isinstance(value, float | decimal.Decimal):
        return (value is None, f"{float(value):.5e}")
    return (value is None, str(value))


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple(_sort_key(x) for x in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(df, con, sql: str, check_columns: bool = True) -> None:
    """Spark DataFrame and DuckDB SQL give the same multiset of rows."""
    columns, expected = duck_rows(con, sql)
    got = spark_rows(df)
    if check_columns:
        assert [c.lower() for c in df.columns] == [c.lower() for c in columns]
    a, b = normalise(got), normalise(expected)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y), f"first differing row:\n spark     {x}\n reference {y}"


def _close(x, y) -> bool:
    if len(x) != len(y):
        return False
    for a, b in zip(x, y):
        if isinstance(a, float) or isinstance(b, float):
            if a is None or b is None or not math.isclose(float(a), float(b), rel_tol=1e-9):
                return False
        elif a != b:
            return False
    return True
