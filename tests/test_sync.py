"""The resumable cash load over a small invented data folder: ranges, reruns and recorded state."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from candlelake.plans import sync
from candlelake.schemas import INPUT_DDL
from candlelake.sinks import logs

from helpers import record

D = [dt.date(2025, 3, 10) + dt.timedelta(days=i) for i in range(4)]
RANGE = {"start_date": D[0], "target_to_date": D[2]}


def payload(day, minutes, **fields):
    return json.dumps({"Success": [record(datetime=f"{day}T10:{m:02}:00", **fields) for m in range(minutes)],
                       "Status": 200, "Error": None})


def path(day, symbol="KUMBH"):
    return f"data/cash/{day:%Y/%m/%d}/{symbol}.parquet"


@pytest.fixture()
def folder(spark, tmp_path):
    """Writes a data folder; tables that a test doesn't give are empty."""
    data_dir = str(tmp_path / "data")

    def write(**tables):
        for name in ("symbol_master", "sync_states", "sync_manifests", "staged_files", "snapshot_summaries",
                     "provider_responses", "cash_candles"):
            if name in tables or not write.done:
                spark.createDataFrame(tables.get(name, []), INPUT_DDL[name]).write.mode("overwrite").parquet(
                    f"{data_dir}/{name}.parquet")
        write.done = True
        return data_dir

    write.done = False
    return write


def landed(*days_and_texts):
    return [(i, "KUMBH", "NSE", "cash", day, day, text, dt.datetime(2025, 3, 20, 8, i))
            for i, (day, text) in enumerate(days_and_texts)]


SYMBOLS = [("KUMBH", "KUMBHA", "Kumbh", "2025-03-10", None), ("OTHER", "OTH", "Other", "2025-03-10", None)]


def state(frame):
    return {r["nse_symbol"]: (r["status"], r["from_date"], r["to_date"], r["row_count"]) for r in frame.collect()}


def test_an_unfinished_range_elsewhere_is_reported_not_started(spark, folder, lake):
    old = dt.date(2025, 1, 6)
    data_dir = folder(symbol_master=SYMBOLS[:1], sync_manifests=[("KUMBH", "KUMBHA", old, old, [path(old)], [])])
    assert sync.sync_cash(spark, data_dir, lake, **RANGE).count() == 0
    assert [r["nse_symbol"] for r in logs.read_rejects(spark, lake, "sync_cash").collect()] == ["KUMBH"]
    kept = logs.read_manifests(spark, lake).select("from_date", F.size("fetched_files")).collect()
    assert kept == [(old, 1)]
