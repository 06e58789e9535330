"""Shared helpers of the tests: row comparison and DuckDB views."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb

OWN_TABLES = ("billing_runs", "billing_lines", "sheet_rows", "mapping_replies", "journal_uploads", "gl_accounts")


def norm(value):
    if isinstance(value, float):
        return repr(value)
    if isinstance(value, Decimal):
        return str(value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return None if value is None else str(value)


def rows_of(df) -> list:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list:
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in OWN_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
