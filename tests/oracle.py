"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("ticket_rows", "ticket_rows_next", "ticket_csv_lines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def cell(v) -> str:
    """A value in a form both engines agree on: integral numbers without a fraction, UTC timestamps."""
    if v is None:
        return "<null>"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (float, decimal.Decimal)):
        v = float(v)
        if math.isnan(v):
            return "<null>"
        if v.is_integer():
            return str(int(v))
        return f"{round(v, 6):.6f}"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return str(v)


def rows_of(rows) -> list[tuple]:
    return sorted(tuple(cell(v) for v in row) for row in rows)


def assert_same(spark_df, con, sql: str) -> None:
    got_rows = spark_df.collect()
    result = con.execute(sql)
    want_columns = [d[0] for d in result.description]
    want_rows = result.fetchall()
    assert spark_df.columns == want_columns, (spark_df.columns, want_columns)
    g, w = rows_of(got_rows), rows_of(want_rows)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    diff = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
