"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "symbol_master", "sync_states", "sync_manifests", "staged_files", "snapshot_summaries",
    "provider_responses", "cash_candles", "futures_lake", "option_candles",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def rows_of_spark(frame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in frame.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    return names, [tuple(_norm(v) for v in row) for row in result.fetchall()]


def assert_same_rows(frame, con, sql: str, ordered: bool = False) -> None:
    """Equal column names and equal rows (as multisets unless ``ordered``)."""
    names, expected = rows_of_sql(con, sql)
    assert frame.columns == names, (frame.columns, names)
    got = rows_of_spark(frame)
    if ordered:
        assert got == expected
        return
    missing = Counter(expected) - Counter(got)
    extra = Counter(got) - Counter(expected)
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
