"""The resumable cash load over all due symbols: fetch-only, upload-only and full runs.

Every run plans from the given tables and from what earlier runs saved in the
same ``lake``: manifests, staged days, load log and state. So resuming needs the
same ``lake``; without one, a run starts in a new folder.

Order of writes: manifests with the planned ranges, started state; staged day
files, then manifests; published rows, then the load log, then manifests; then
completed and failed state. A stop between any two is repaired by a rerun:
staged days are replaced, committed files are found in the load log and not
published again, and state is recorded last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.functions.paths import cash_path
from candlelake.operators import backfill as B
from candlelake.operators import responses as R
from candlelake.operators import state as S
from candlelake.operators import uploads as U
from candlelake.plans.control import committed_cash
from candlelake.plans.inputs import Inputs, fresh_lake
from candlelake.plans.responses import DEFAULT_STAGED_AT, add_fetched, latest_rows
from candlelake.sinks import changes
from candlelake.sinks import logs as L
from candlelake.sinks import staging as G
from candlelake.sinks import tables as T
from candlelake.sources.control import load_manifests
from candlelake.session import materialize, small_side, work_dir

DEFAULT_AS_OF = S.DEFAULT_AS_OF


def _changes(inputs: Inputs, lake: str) -> DataFrame:
    """The given state rows and every change that runs in this lake logged."""
    return S.snapshot_transitions(inputs.states, 0).unionByName(L.read_transitions(inputs.spark, lake))


def _current_manifests(inputs: Inputs, lake: str) -> DataFrame:
    """Given manifests, overridden by the ones this lake saved."""
    saved = load_manifests(L.read_manifests(inputs.spark, lake))
    return inputs.manifests.join(saved.select("nse_symbol"), "nse_symbol", "left_anti").unionByName(saved)


def _staged_paths(inputs: Inputs, lake: str) -> DataFrame:
    """Paths of the given staged files and of the days staged in this lake."""
    own = G.read_fetched_days(inputs.spark, lake).select(F.col("source_path").alias("path"))
    return inputs.staged_files.select("path").unionByName(own).distinct()


def _staged_candles(inputs: Inputs, lake: str) -> DataFrame:
    """Candles of all staged files; a day staged in this lake replaces the given file."""
    own = G.read_fetched_days(inputs.spark, lake).select("source_path")
    return inputs.candles.join(own, "source_path", "left_anti").unionByName(G.read_staged(inputs.spark, lake))


def needed_ranges(inputs: Inputs, states: DataFrame, symbols: list[str] | None = None,
                  start_date: dt.date | None = None, target_to_date: dt.date = S.DEFAULT_TARGET,
                  max_days: int = 30, allow_large: bool = False) -> DataFrame:
    """The range to sync of every due symbol, or of the named ``symbols``, where its check passes."""
    if symbols is None:
        chosen = S.due_symbols(inputs.symbols, states, target_to_date)
    else:
        asked = inputs.spark.createDataFrame([(s,) for s in symbols], "requested STRING")
        chosen = S.lookup_symbols(inputs.symbols, asked)[0].select("nse_symbol").distinct()
    ranges = S.sync_ranges(chosen, S.lookup_state(inputs.symbols, states), inputs.symbols, target_to_date, start_date)
    return S.check_ranges(ranges, max_days, allow_large).where(F.col("outcome") == "ok")


def fetch(inputs: Inputs, lake: str, staged_at: dt.datetime, ranges: DataFrame, known: DataFrame,
          manifests: DataFrame, chunk_days: int = 1) -> DataFrame:
    """Stage the planned days from the latest accepted responses; returns the days.

    A day is planned when it lies in a request chunk of ``ranges`` that neither
    the ``known`` manifests nor the staged files hold in full; only the days
    responses cover are checked. ``manifests`` are saved with the new files.
    """
    rows, requests = latest_rows(inputs, lake=lake)
    days = G.staged_days(rows, requests)
    wanted = B.planned_days(days, ranges, known, _staged_paths(inputs, lake), chunk_days)
    days = materialize(days.join(wanted, ["nse_symbol", "trade_date"], "left_semi"),
                       f"{work_dir(inputs.spark, lake)}/planned_days")
    rows = rows.join(days.select("nse_symbol", "trade_date"), ["nse_symbol", "trade_date"], "left_semi")
    G.write_staged(rows, days, lake, staged_at)
    L.save_manifests(add_fetched(manifests, days, inputs.symbols), lake)
    return days


def sync_cash_fetch_only(spark: SparkSession, data_dir: str, lake: str | None = None,
                         staged_at: dt.datetime = DEFAULT_STAGED_AT, chunk_days: int = 1, allow_large: bool = True,
                         **range_args) -> DataFrame:
    """Stage landed responses for all planned requests; state is left unchanged.

    ``range_args`` are those of ``needed_ranges``.
    """
    lake = lake or fresh_lake(spark, data_dir)
    inputs = Inputs(spark, data_dir, lake)
    states = S.current_state(_changes(inputs, lake))
    ranges = materialize(needed_ranges(inputs, states, allow_large=allow_large, **range_args),
                         f"{work_dir(spark, lake)}/ranges")
    known = _current_manifests(inputs, lake)
    planned = U.planned_manifests(U.reconcile_manifests(ranges, known), known, inputs.symbols,
                                  _staged_paths(inputs, lake))
    return fetch(inputs, lake, staged_at, ranges, known, planned, chunk_days)


def _committed(inputs: Inputs, lake: str) -> DataFrame:
    """Paths committed by earlier loads: the table's lineage and this lake's load log."""
    logged = U.lineage_sources(L.read_load_log(inputs.spark, lake))
    return committed_cash(inputs).unionByName(logged).distinct()


def _accounted(manifests: DataFrame, status: DataFrame) -> DataFrame:
    """Symbols whose every range day has a fetched file and every file is accounted for."""
    # A list shorter than the range has gaps for sure; only the others are compared day by day.
    n_days = F.datediff("to_date", "from_date") + 1
    manifests = manifests.where((F.size("fetched_files") > 0) & (F.size("fetched_files") >= n_days))
    days = manifests.where(n_days > 0).select(
        "nse_symbol", F.explode(F.sequence("from_date", "to_date")).alias("d")
    ).withColumn("path", cash_path(F.col("d"), F.col("nse_symbol")))
    fetched = manifests.select("nse_symbol", F.explode("fetched_files").alias("path")).distinct()
    gaps = days.join(fetched, ["nse_symbol", "path"], "left_anti").select("nse_symbol").distinct()
    open_files = status.where(~F.col("status").isin("uploaded", "empty", "committed")).select("nse_symbol").distinct()
    return (
        manifests.select("nse_symbol")
        .join(gaps, "nse_symbol", "left_anti").join(open_files, "nse_symbol", "left_anti")
    )


def publish(inputs: Inputs, lake: str, manifests: DataFrame, staged_files: DataFrame, candles: DataFrame,
            loaded_at: dt.datetime, replace: bool) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Publish pending files of unblocked symbols; returns (rows, manifests after, statuses after).

    Without pending files, no candles are read.
    """
    changes.finish(inputs.spark, lake, T.CASH)
    counts = G.file_counts(inputs.spark, inputs.staged_files, inputs.candles, lake)
    # One row per fetched file; written once since every later write reads it.
    status = materialize(U.classify_uploads(manifests, staged_files, counts, _committed(inputs, lake)),
                         f"{work_dir(inputs.spark, lake)}/upload_status")
    blocked = status.where(F.col("status") == "missing").select("nse_symbol").distinct()
    pending = status.where(F.col("status") == "pending").join(blocked, "nse_symbol", "left_anti")
    rows = G.publish_files(candles, U.load_batches(pending), lake, loaded_at, replace)
    published = pending.select("nse_symbol", "path").withColumn("status", F.lit("committed"))
    after = status.join(published.select("nse_symbol", "path"), ["nse_symbol", "path"], "left_anti").select(
        "nse_symbol", "path", "status").unionByName(published)
    progressed = U.record_progress(manifests, after.withColumn("row_count", F.lit(0)))
    L.save_manifests(progressed, lake)
    return rows, progressed, after


def _complete(inputs: Inputs, lake: str, manifests: DataFrame, status: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Record every fully accounted range as completed, unless the state says so already; returns these ranges."""
    changes = _changes(inputs, lake)
    # A start hides the completed range before it, which the new one extends.
    settled = S.current_state(changes.where(F.col("kind").isin("snapshot", "complete")))
    coverage = S.merge_coverage(manifests, settled)
    counts = U.synced_row_counts(manifests, G.file_counts(inputs.spark, inputs.staged_files, inputs.candles, lake))
    done = _accounted(manifests, status).join(manifests, "nse_symbol").join(coverage, "nse_symbol").join(
        counts, "nse_symbol"
    ).select(
        "nse_symbol", F.col("coverage_from").alias("from_date"), "to_date", "row_count",
        F.concat(F.lit("data/cash/"), F.col("nse_symbol")).alias("local_path"),
        F.lit(None).cast("string").alias("r2_prefix"),
    )
    done = materialize(done, f"{work_dir(inputs.spark, lake)}/completed")
    said = S.cash_states(S.current_state(changes)).where("status = 'completed'").select(
        "nse_symbol", F.col("from_date").alias("_from"), F.col("to_date").alias("_to"))
    covers = (done["nse_symbol"] == said["nse_symbol"]) & (F.col("_from") <= F.col("from_date")) & (
        F.col("_to") >= F.col("to_date"))
    L.append_transitions(S.complete_transitions(done.join(said, covers, "left_anti"), as_of), lake)
    return done


def sync_cash_upload_only(spark: SparkSession, data_dir: str, lake: str | None = None,
                          loaded_at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Publish what is staged: pending files in batches with lineage, manifests, completed state."""
    lake = lake or fresh_lake(spark, data_dir)
    inputs = Inputs(spark, data_dir, lake)
    candles = _staged_candles(inputs, lake)
    rows, manifests, status = publish(inputs, lake, _current_manifests(inputs, lake), _staged_paths(inputs, lake),
                                      candles, loaded_at, replace=False)
    _complete(inputs, lake, load_manifests(manifests), status, loaded_at)
    return rows


def sync_cash(spark: SparkSession, data_dir: str, lake: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF,
              staged_at: dt.datetime = DEFAULT_STAGED_AT, chunk_days: int = 1, **range_args) -> DataFrame:
    """Plan, stage, publish and record state for every due symbol; returns the state after the run.

    ``range_args`` are those of ``needed_ranges``: named symbols, first and last
    date, the longest range allowed. A symbol whose unfinished range can't be
    joined to the needed one is reported among the rejects and not started.
    Published symbol-days are replaced whole, so a replay never doubles rows.
    """
    lake = lake or fresh_lake(spark, data_dir)
    inputs = Inputs(spark, data_dir, lake)
    states = materialize(S.current_state(_changes(inputs, lake)), f"{work_dir(spark, lake)}/states_before")
    known = _current_manifests(inputs, lake)
    plan = materialize(U.reconcile_manifests(needed_ranges(inputs, states, **range_args), known),
                       f"{work_dir(spark, lake)}/plan")
    L.write_rejects(U.manifest_conflicts(plan), lake, "sync_cash")
    ready = plan.where(F.col("action") != "conflict")
    planned = materialize(U.planned_manifests(plan, known, inputs.symbols, _staged_paths(inputs, lake)),
                          f"{work_dir(spark, lake)}/planned_manifests")
    L.save_manifests(planned, lake)
    L.append_transitions(S.start_transitions(ready, as_of), lake)

    fetch(inputs, lake, staged_at, ready, planned, planned, chunk_days)
    candles = _staged_candles(inputs, lake)
    _, manifests, status = publish(inputs, lake, _current_manifests(inputs, lake), _staged_paths(inputs, lake),
                                   candles, as_of, replace=True)
    done = _complete(inputs, lake, load_manifests(manifests), status, as_of)

    unfinished = ready.join(done, "nse_symbol", "left_anti").select(
        "nse_symbol", F.col("from_date").alias("_from"), F.col("to_date").alias("_to"))
    tried = R.latest(R.spread(inputs.responses)).join(small_side(unfinished), "nse_symbol").where(
        (F.col("from_date") <= F.col("_to")) & (F.col("to_date") >= F.col("_from"))).drop("_from", "_to")
    failures = R.rejection_errors(tried)
    L.append_transitions(S.fail_transitions(failures, as_of), lake)
    L.summarize_transitions(spark, lake)
    return S.current_state(_changes(inputs, lake))
