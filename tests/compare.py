"""Engine-independent comparison of query results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from strata.sources.tables import (BANK_TABLE, BANK_UPDATE_TABLE, COFFEE_SERIAL_TABLE, COFFEE_TEXT_TABLE,
                                   FEED_TABLE)

TABLES = (BANK_TABLE, BANK_UPDATE_TABLE, COFFEE_SERIAL_TABLE, COFFEE_TEXT_TABLE, FEED_TABLE)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def _normal(value):
    if value is None:
        return ("~null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("~nan",)
        return ("f", float(f"{value:.9g}"))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value.isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, bool):
        return ("i", int(value))
    if isinstance(value, int):
        return ("i", value)
    return ("s", str(value))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_normal(v) for v in row) for row in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    left, right = normalized(s_rows), normalized(d_rows)
    for a, b in zip(left, right):
        assert a == b, (a, b)
