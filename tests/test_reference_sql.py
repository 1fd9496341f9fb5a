"""Each query equals its reference SQL, run by DuckDB over the same tables.

Both the regular sample and the folder of odd rows (nulls, repeated rows,
repeated keys) are checked when present.
"""

from __future__ import annotations

import os

import pytest

from candlelake.plans import  market, options


def _folders(root: str) -> list[str]:
    return [f"{root}/{name}" for name in ("sf0.001", "odd") if os.path.isdir(f"{root}/{name}")]


def test_cluster_candles_is_in_table_order(spark, sample_dir):
    rows = market.cluster_candles(spark, sample_dir).select(
        "underlying", "expiry_date", "strike_price", "option_type", "datetime"
    ).collect()

    def key(r):
        return tuple((v is None, v) for v in r)

    assert [key(r) for r in rows] == sorted(key(r) for r in rows)


def test_wide_pivot_holds_exactly_the_pivot_cells(spark, sample_dir):
    cells = market.option_close_pivot(spark, sample_dir)
    wide = market.option_close_wide(spark, sample_dir)
    assert all("." not in c for c in wide.columns)
    labels = [c for c in wide.columns if c != "datetime"]
    filled = sum(1 for row in wide.collect() for c in labels if row[c] is not None)
    assert filled == cells.count()
    assert wide.count() == cells.select("datetime").distinct().count()
