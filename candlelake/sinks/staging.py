"""Staged day files, appends, symbol-day replacement and table relayout.

Staged layout: ``staged/cash/day=…/symbol=…``, one zstd file per symbol-day
with all declared columns, so that a file can also be read alone. A symbol-day's rows are bounded (one trading session of minutes),
so hashing on the symbol-day gives each file one task without skew. Every
staged day, empty ones included, is appended to ``fetched_days`` with its row
count; the latest entry of a day decides, so a day that became empty
supersedes an older file without deleting it.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake.functions.paths import cash_path, path_date, path_symbol
from candlelake.operators.uploads import load_lineage
from candlelake.schemas import CASH_COLUMNS, CASH_DDL
from candlelake.sinks import changes as C
from candlelake.sinks import tables as T
from candlelake.sinks.logs import read_or_empty
from candlelake.sources.files import file_row_counts

FETCHED_DDL = "nse_symbol STRING, trade_date DATE, source_path STRING, row_count BIGINT, staged_at TIMESTAMP_NTZ, saved_seq BIGINT"


def staged_root(lake: str) -> str:
    return f"{lake.rstrip('/')}/staged/cash"


def staged_days(rows: DataFrame, responses: DataFrame) -> DataFrame:
    """Staged days of normalized ``rows``, plus empty days of ``responses``' ranges.

    ``rows`` are candles; ``responses`` the responses they came from (with
    ``nse_symbol``, ``from_date``, ``to_date``). A response day without rows
    is staged with row count 0. Rows are filed under their own trade date.
    """
    with_rows = rows.groupBy("nse_symbol", "trade_date").agg(F.count(F.lit(1)).alias("row_count"))
    days = responses.where(F.col("from_date") <= F.col("to_date")).select(
        "nse_symbol", F.explode(F.sequence("from_date", "to_date")).alias("trade_date")
    ).distinct()
    empty = days.join(with_rows, ["nse_symbol", "trade_date"], "left_anti").withColumn(
        "row_count", F.lit(0).cast("bigint")
    )
    return with_rows.unionByName(empty).select(
        "nse_symbol", "trade_date", cash_path(F.col("trade_date"), F.col("nse_symbol")).alias("source_path"),
        "row_count",
    )


def write_staged(rows: DataFrame, days: DataFrame, lake: str, staged_at: dt.datetime) -> None:
    """Write one file per non-empty symbol-day (replacing it) and log every staged day."""
    (
        rows.select(*CASH_COLUMNS, F.col("trade_date").alias("day"), F.col("nse_symbol").alias("symbol"))
        .repartition("day", "symbol")
        .sortWithinPartitions("day", "symbol", "datetime")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
        .partitionBy("day", "symbol")
        .parquet(staged_root(lake))
    )
    days.withColumn("staged_at", F.lit(staged_at).cast("timestamp_ntz")).withColumn(
        "saved_seq", F.lit(time.time_ns())
    ).write.mode("append").parquet(f"{lake.rstrip('/')}/fetched_days")


def read_fetched_days(spark: SparkSession, lake: str) -> DataFrame:
    """Latest log entry per staged symbol-day."""
    log = read_or_empty(spark, f"{lake.rstrip('/')}/fetched_days", FETCHED_DDL)
    w = Window.partitionBy("nse_symbol", "trade_date").orderBy(F.col("saved_seq").desc())
    return log.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n", "saved_seq")


def read_staged(spark: SparkSession, lake: str) -> DataFrame:
    """Staged candles with ``source_path``, days whose latest entry is empty left out."""
    current = read_fetched_days(spark, lake).where(F.col("row_count") > 0).select("nse_symbol", "trade_date")
    files = read_or_empty(spark, staged_root(lake), CASH_DDL)
    return files.join(current, ["nse_symbol", "trade_date"], "left_semi").select(
        *CASH_COLUMNS, cash_path(F.col("trade_date"), F.col("nse_symbol")).alias("source_path")
    )


def file_counts(spark: SparkSession, staged_files: DataFrame, candles: DataFrame, lake: str) -> DataFrame:
    """``source_path, row_count`` of the given staged files and of the days staged in this lake, which come first.

    Rows of given files are counted once and kept; later runs only count files that are new or have changed.
    """
    path = f"{lake.rstrip('/')}/file_counts"
    known = read_or_empty(spark, path, "source_path STRING, modified_at TIMESTAMP_NTZ, row_count BIGINT")
    listed = staged_files.groupBy(F.col("path").alias("source_path")).agg(F.max("modified_at").alias("modified_at"))
    new = listed.join(known, ["source_path", "modified_at"], "left_anti")
    if not new.isEmpty():
        new.join(file_row_counts(candles), "source_path", "left").select(
            "source_path", "modified_at", F.coalesce("row_count", F.lit(0)).alias("row_count")).write.mode("append").parquet(path)
        known = read_or_empty(spark, path, "source_path STRING, modified_at TIMESTAMP_NTZ, row_count BIGINT")
    own = read_fetched_days(spark, lake).select("source_path", "row_count")
    given = known.groupBy("source_path").agg(F.max_by("row_count", "modified_at").alias("row_count"))
    return given.join(own, "source_path", "left_anti").unionByName(own)


def publish_files(candles: DataFrame, batches: DataFrame, lake: str, loaded_at: dt.datetime,
                  replace: bool = False) -> DataFrame:
    """Publish the candles of the staged files in ``batches`` to the cash table, with lineage; returns the rows.

    The table keeps its other rows. With ``replace``, it drops what it held of the files' own symbol-days.
    """
    rows = candles.join(batches.select(F.col("path").alias("source_path")).distinct(), "source_path", "left_semi").select(
        *CASH_COLUMNS)
    own = batches.select(path_date(F.col("path")).alias("trade_date"), path_symbol(F.col("path")).alias("nse_symbol"))
    C.change(candles.sparkSession, lake, T.CASH, rows, load_lineage(batches, "overwrite" if replace else "append"), loaded_at,
             replaced=own.distinct() if replace else None)
    return rows


def replace_symbol_days(published: DataFrame, replacement: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(result, rejected): the table with whole symbol-days replaced.

    Published rows of a replaced key are dropped and the replacement rows put
    in; a key without replacement rows is cleared. Replacement rows outside
    their keys are rejected, not written.
    """
    k = keys.select("nse_symbol", "trade_date").distinct()
    inside = replacement.join(k, ["nse_symbol", "trade_date"], "left_semi")
    rejected = replacement.join(k, ["nse_symbol", "trade_date"], "left_anti")
    kept = published.join(k, ["nse_symbol", "trade_date"], "left_anti")
    return kept.select(*CASH_COLUMNS).unionByName(inside.select(*CASH_COLUMNS)), rejected


def relayout(spark: SparkSession, rows: DataFrame, spec: T.TableSpec, lake: str, version: str | None = None) -> None:
    """Rewrite ``rows`` in the spec's layout to a new location, then make that the table.

    The old location is left in place; the table moves only after the new files are fully written. Properties that
    differ are set, the format version never.
    """
    version = version or uuid.uuid4().hex[:12]
    T.write_table(rows, spec, T.table_location(lake, spec, version))
    C.fill(spark, lake, spec, rows)
    T.move_table(spark, lake, spec, version)
    C.register(spark, lake, spec)
