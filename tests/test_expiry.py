"""Expiring commits never forgets a published file; the history is invented."""

import datetime as dt

from candlelake.operators import uploads
from candlelake.plans import publish
from candlelake.schemas import INPUT_DDL
from candlelake.sinks import logs


def test_no_committed_path_is_forgotten(spark, tmp_path):
    day = dt.datetime(2025, 3, 1)
    rows = [(k, k - 1, "cash.ohlcv", day + dt.timedelta(days=k // 2), "append",
             {"source_paths": f'["a/{k}", "a/{k % 15}", ""]'} if k % 3 else {"source_path": f"b/{k}"}) for k in range(40)]
    rows += [(100 + k, None, "options.ohlcv", day, "append", {"source_path": "a/1"}) for k in range(11)]
    frame = spark.createDataFrame(rows, INPUT_DDL["snapshot_summaries"])
    frame.write.parquet(f"{tmp_path}/data/snapshot_summaries.parquet")
    lake = f"{tmp_path}/lake"
    for _ in range(2):  # a repeated run changes nothing
        expired = {r["snapshot_id"]: r["lost_paths"] for r in publish.expire_snapshots(spark, f"{tmp_path}/data", lake).collect()}
        assert set(expired) == {*range(30), 100} and expired[100] == []
        left = spark.read.parquet(f"{lake}/tables/snapshot_summaries")
        assert {r["snapshot_id"] for r in left.collect()} == {*range(30, 40), *range(101, 111)}
        known = uploads.committed_sources(left).union(uploads.lineage_sources(logs.read_load_log(spark, lake))).distinct()
        assert sorted(known.collect()) == sorted(uploads.committed_sources(frame).collect())
