"""Date and timestamp text rules, and staged path names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from candlelake.functions.dates import parse_date, parse_timestamp
from candlelake.functions.paths import cash_path, path_date, path_symbol


def _dates(spark, texts):
    frame = spark.createDataFrame([(t,) for t in texts], "t STRING")
    return [r.d for r in frame.select(parse_date(F.col("t")).alias("d")).collect()]


def test_date_forms(spark):
    texts = ["2011-03-04", "04-MAR-2011", "04-Mar-11", " 2011-03-04 ", "2011-03-04 00:00:00", "20110304"]
    assert _dates(spark, texts) == [dt.date(2011, 3, 4)] * len(texts)


def test_two_digit_years_and_impossible_dates(spark):
    got = _dates(spark, ["29-NOV-1995", "29-Nov-95", "01-Jan-68", "01-Jan-69", "31-Feb-2020", "", None])
    assert got == [dt.date(1995, 11, 29), dt.date(1995, 11, 29), dt.date(2068, 1, 1), dt.date(1969, 1, 1),
                   None, None, None]


def test_timestamps_keep_wall_clock(spark):
    texts = ["2025-02-04T03:20:22", "2025-02-04 03:20:22", "2025-02-04T03:20:22+00:00", "2025-02-04T03:20:22.000Z"]
    frame = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r.ts for r in frame.select(parse_timestamp(F.col("t")).alias("ts")).collect()]
    assert got == [dt.datetime(2025, 2, 4, 3, 20, 22)] * 4


def test_path_round_trip(spark):
    path = "data/cash/2026/01/02/KUMBH.parquet"
    row = spark.createDataFrame([(path,)], "p STRING").select(
        path_date(F.col("p")).alias("d"), path_symbol(F.col("p")).alias("s"),
        cash_path(path_date(F.col("p")), path_symbol(F.col("p"))).alias("back"),
    ).collect()[0]
    assert (row.d, row.s, row.back) == (dt.date(2026, 1, 2), "KUMBH", path)


def test_dashes_stand_at_both_places_or_at_none(spark):
    texts = ["2025-0105", "202501-05", "20250105", "2025-01-05"]
    rows = spark.createDataFrame([(t,) for t in texts], "t STRING").select(parse_date(F.col("t"))).collect()
    assert [r[0] for r in rows] == [None, None, dt.date(2025, 1, 5), dt.date(2025, 1, 5)]
