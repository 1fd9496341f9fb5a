"""Table loads, symbol-day replacement and the ingest stream: reruns never double rows."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from candlelake.schemas import CASH_DDL
from candlelake.sinks import staging as G
from candlelake.sources.tables import read_table


def test_replacing_symbol_days_keeps_other_days(spark):
    def candle(symbol, day, minute, close):
        t = dt.datetime.combine(day, dt.time(9, minute))
        return (t, day, symbol, "NSE", "cash", 1.0, 1.0, 1.0, close, 1, None, t)

    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    published = spark.createDataFrame([candle("A", d1, 15, 1.0), candle("A", d2, 15, 1.0), candle("B", d1, 15, 1.0)],
                                      CASH_DDL)
    replacement = spark.createDataFrame([candle("A", d1, 15, 2.0), candle("A", d1, 16, 2.0)], CASH_DDL)
    keys = spark.createDataFrame([("A", d1)], "nse_symbol STRING, trade_date DATE")
    result, rejected = G.replace_symbol_days(published, replacement, keys)
    got = sorted((r.nse_symbol, r.trade_date.day, r.close) for r in result.collect())
    assert got == [("A", 1, 2.0), ("A", 1, 2.0), ("A", 2, 1.0), ("B", 1, 1.0)]
    assert rejected.count() == 0
    twice, _ = G.replace_symbol_days(result, replacement, keys)
    assert twice.count() == result.count()
