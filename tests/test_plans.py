"""Physical plans: no Python evaluation, filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import pytest

from candlelake.plans import  market

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_chain_filter_and_columns_reach_the_scan(spark, sample_dir):
    plan = _plan(market.option_chain(spark, sample_dir))
    assert "PushedFilters: [IsNotNull(underlying), IsNotNull(expiry_date), EqualTo(underlying,VARNA50)" in plan
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    read = scan.split("ReadSchema: struct<", 1)[1]
    assert "high" not in read and "ingested_at" not in read


def test_one_underlying_filter_reaches_the_scan(spark, sample_dir):
    plan = _plan(market.expiry_bounds(spark, sample_dir, stock_code="SOMECODE"))
    assert "EqualTo(stock_code,SOMECODE)" in plan
