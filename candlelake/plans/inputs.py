"""Typed inputs of a data folder, built lazily and shared by the jobs."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.operators import responses as R
from candlelake.session import ensure_runtime, lake_dir, materialize, work_dir
from candlelake.sources import control as C
from candlelake.sources.tables import read_table


def fresh_lake(spark: SparkSession, data_dir: str) -> str:
    """A new run folder under the session's lake folder for ``data_dir``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{lake_dir(spark, data_dir)}/runs/{stamp}-{uuid.uuid4().hex[:8]}"


class Inputs:
    """The given tables of ``data_dir``, typed where the product types them.

    With ``lake``, the typed symbol master and sync state are written once to
    the job's work folder, so the text-date rules run once per job however
    many steps read them.
    """

    def __init__(self, spark: SparkSession, data_dir: str, lake: str | None = None):
        ensure_runtime(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.lake = lake

    def _kept(self, frame: DataFrame, name: str) -> DataFrame:
        if self.lake is None:
            return frame
        return materialize(frame, f"{work_dir(self.spark, self.lake)}/{name}")

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def _symbols(self) -> tuple[DataFrame, DataFrame]:
        valid, rejects = C.load_symbols(self.raw("symbol_master"))
        return self._kept(valid, "symbols"), rejects

    @property
    def symbols(self) -> DataFrame:
        return self._symbols[0]

    @property
    def symbol_rejects(self) -> DataFrame:
        return self._symbols[1]

    @cached_property
    def _states(self) -> tuple[DataFrame, DataFrame]:
        valid, rejects = C.load_sync_state(self.raw("sync_states"))
        return self._kept(C.latest_states(valid), "states"), rejects

    @property
    def states(self) -> DataFrame:
        return self._states[0]

    @property
    def state_rejects(self) -> DataFrame:
        return self._states[1]

    @property
    def manifests(self) -> DataFrame:
        return C.load_manifests(self.raw("sync_manifests"))

    @property
    def staged_files(self) -> DataFrame:
        return self.raw("staged_files")

    @property
    def snapshots(self) -> DataFrame:
        return self.raw("snapshot_summaries")

    @property
    def responses(self) -> DataFrame:
        return self.raw("provider_responses")

    @property
    def candles(self) -> DataFrame:
        return self.raw("cash_candles")

    @property
    def futures(self) -> DataFrame:
        return self.raw("futures_lake")

    @property
    def options(self) -> DataFrame:
        return self.raw("option_candles")

    def latest_accepted(self) -> DataFrame:
        """Latest landing per request, accepted by the envelope checks, with body and records."""
        checked = R.with_checks(R.latest(R.spread(self.responses)))
        return R.keep_where(checked, F.col("reject_reason").isNull())
