"""Backfill planning jobs: chunks, missing chunks, requests, coverage gaps, the plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.operators import backfill as B
from candlelake.operators import state as S
from candlelake.plans.control import check_ranges, sync_ranges
from candlelake.plans.inputs import Inputs, fresh_lake
from candlelake.session import materialize
from candlelake.sinks import logs as L


def date_chunks(spark: SparkSession, data_dir: str, chunk_days: int = 1, **range_args) -> DataFrame:
    """Request chunks of ``chunk_days`` tiling every ok range."""
    ok = check_ranges(spark, data_dir, **range_args).where(F.col("outcome") == "ok")
    return B.date_chunks(ok, chunk_days)


def missing_chunks(spark: SparkSession, data_dir: str, chunk_days: int = 1, **range_args) -> DataFrame:
    """Chunks not yet fetched: some day neither in the manifest nor staged."""
    inputs = Inputs(spark, data_dir)
    chunks = date_chunks(spark, data_dir, chunk_days, **range_args)
    return B.missing_chunks(chunks, inputs.manifests, inputs.staged_files)


def request_table(spark: SparkSession, data_dir: str, chunk_days: int = 1, **range_args) -> DataFrame:
    """The broker request for every chunk still to fetch."""
    inputs = Inputs(spark, data_dir)
    missing = missing_chunks(spark, data_dir, chunk_days, **range_args)
    return B.request_table(missing, inputs.symbols).drop("chunk_end")


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days inside completed cash ranges never fetched or staged."""
    inputs = Inputs(spark, data_dir)
    return B.coverage_gaps(inputs.states, inputs.manifests, inputs.staged_files)


def plan_backfill(spark: SparkSession, data_dir: str, lake: str | None = None,
                  target_to_date: dt.date = S.DEFAULT_TARGET, start_date: dt.date | None = None,
                  max_days: int = 30, allow_large: bool = False, chunk_days: int = 1) -> DataFrame:
    """Range, range check and request count for every due symbol; writes the request table.

    Symbols without a start date go to rejects; the others are planned.
    """
    lake = lake or fresh_lake(spark, data_dir)
    inputs = Inputs(spark, data_dir, lake)
    due = S.due_symbols(inputs.symbols, inputs.states, target_to_date)
    ranges = S.sync_ranges(due, S.lookup_state(inputs.symbols, inputs.states), inputs.symbols, target_to_date,
                           start_date)
    checked = S.check_ranges(ranges, max_days, allow_large)
    ok = checked.where(F.col("outcome") == "ok")
    missing = B.missing_chunks(B.date_chunks(ok, chunk_days), inputs.manifests, inputs.staged_files)
    requests = materialize(B.request_table(missing, inputs.symbols), f"{lake.rstrip('/')}/requests")
    L.write_rejects(
        ranges.where(F.col("flag") == "no_start_date").select(
            F.lit(None).cast("bigint").alias("response_id"), "nse_symbol", F.lit(None).cast("int").alias("record_pos"),
            F.lit("no_start_date").alias("reject_reason"), F.to_json(F.struct("nse_symbol", "to_date")).alias("raw"),
        ),
        lake, "plan_backfill",
    )
    counts = requests.groupBy("nse_symbol").agg(F.count(F.lit(1)).alias("request_count"))
    outcome = checked.select("nse_symbol", F.col("outcome").alias("_outcome"))
    return (
        ranges.join(outcome, "nse_symbol", "left")
        .join(counts, "nse_symbol", "left")
        .select(
            "nse_symbol", "from_date", "to_date",
            F.when(F.col("flag") == "no_start_date", F.lit("no_start_date")).otherwise(F.col("_outcome")).alias("outcome"),
            F.when(F.col("_outcome") == "ok", F.coalesce("request_count", F.lit(0))).otherwise(F.lit(0))
            .cast("bigint").alias("request_count"),
        )
    )
