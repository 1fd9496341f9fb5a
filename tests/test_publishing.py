"""Publishing staged files, repeated state keys and wide pivots over small invented tables."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from candlelake.operators import analytics
from candlelake.plans.publish import append_candles
from candlelake.schemas import CASH_COLUMNS, CASH_DDL
from candlelake.sinks import logs, staging
from candlelake.sources import control

DAYS = [dt.date(2025, 3, 10), dt.date(2025, 3, 11)]
LOADED = dt.datetime(2025, 3, 12)


def candles(spark, rows):
    """``(source, day, minute)`` to candles of one symbol."""
    own = [(dt.datetime.combine(DAYS[d], dt.time(10, m)), DAYS[d], "KUMBH", "NSE", "cash", 1.0, 2.0, 0.5, 1.5, 10, None,
            dt.datetime(2025, 3, 12), source) for source, d, m in rows]
    return spark.createDataFrame(own, CASH_DDL + ", source_path STRING")


def files(spark, *names):
    """Batches of staged files as the publishing jobs list them."""
    rows = [("KUMBH", f"data/cash/2025/03/{DAYS[d].day}/{n}.parquet", 0, 1) for n, d in names]
    return spark.createDataFrame(rows, "nse_symbol STRING, path STRING, batch_no INT, row_count BIGINT")


def publish(spark, lake, own, *names):
    batches = files(spark, *names)
    own = own.withColumn("source_path", F.concat(F.lit("data/cash/2025/03/"), F.col("source_path"), F.lit(".parquet")))
    return staging.publish_files(own, batches, lake, LOADED)


def test_a_staged_file_holds_all_columns_in_order(spark, lake):
    rows = candles(spark, [("a", 0, 2), ("a", 0, 1)])
    staging.write_staged(rows, spark.createDataFrame([("KUMBH", DAYS[0], "p", 2)], "nse_symbol STRING, trade_date DATE, source_path STRING, row_count BIGINT"), lake, LOADED)
    (file,) = glob.glob(f"{staging.staged_root(lake)}/*/*/*.parquet")
    alone = spark.read.parquet(file)
    assert alone.columns == list(CASH_COLUMNS)
    assert [r["datetime"].minute for r in alone.collect()] == [1, 2]


def test_transitions_are_numbered_on(spark, lake):
    def transition(seq, status):
        return spark.createDataFrame([("cash", "KUMBH", seq, status)], "market_type STRING, nse_symbol STRING, seq BIGINT, status STRING")

    logs.append_transitions(transition(3, "failed"), lake)
    logs.append_transitions(transition(2, "completed"), lake)
    rows = logs.read_transitions(spark, lake).orderBy("seq").select("seq", "status").collect()
    assert rows == [(3, "failed"), (5, "completed")]


def test_repeated_state_keys_all_stay(spark):
    columns = ["market_type", "nse_symbol", "status", "from_date", "to_date", "local_path", "r2_prefix", "error",
               "started_at", "completed_at", "updated_at"]
    rows = [("cash", "KUMBH", "failed", "2025-03-10", "", *[None] * 5, "2025-03-11 08:00:00"),
            ("cash", "KUMBH", "completed", "2025-03-10", "2025-03-11", *[None] * 5, "2025-03-12 08:00:00")]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} STRING" for c in columns)).withColumn("row_count", F.lit(1).cast("long"))
    valid, rejected = control.load_sync_state(raw)
    assert valid.count() == 2 and rejected.count() == 0
    assert [r["status"] for r in control.latest_states(valid).collect()] == ["completed"]


def test_wide_pivot_tells_types_in_either_case_apart(spark, tmp_path):
    at = dt.datetime(2025, 3, 10, 10, 0)
    cells = spark.createDataFrame([(at, 155.5, "PE", 1.0), (at, 155.5, "pe", 2.0)],
                                  "datetime TIMESTAMP_NTZ, strike_price DOUBLE, option_type STRING, mean_close DOUBLE")
    analytics.option_close_wide(cells).write.parquet(str(tmp_path / "wide"))
    assert spark.read.parquet(str(tmp_path / "wide")).columns == ["datetime", "155p5_PE", "155p5_PE_lower"]
