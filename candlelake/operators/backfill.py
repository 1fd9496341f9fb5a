"""Backfill planning for every due symbol at once: chunks, what is missing, requests.

A symbol-day is fetched when its staged path is listed in the symbol's
manifest or present among the staged files. Ranges are expanded to days with
``sequence``; a day's work is a row, so no symbol's range is held in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.functions.paths import cash_path
from candlelake.sources.control import manifest_paths
from candlelake.operators.state import cash_states

INTERVAL = "1minute"
EXCHANGE = "NSE"
PRODUCT = "cash"


def date_chunks(ranges: DataFrame, chunk_days: int = 1) -> DataFrame:
    """Consecutive inclusive chunks of ``chunk_days`` tiling each range; reversed ranges give none."""
    if chunk_days < 1:
        raise ValueError("chunk_days must be >= 1")
    step = F.expr(f"INTERVAL {int(chunk_days)} DAYS")
    return (
        ranges.where(F.col("from_date") <= F.col("to_date"))
        .select("nse_symbol", "to_date", F.explode(F.sequence("from_date", "to_date", step)).alias("chunk_start"))
        .select("nse_symbol", "chunk_start",
                F.least(F.date_add("chunk_start", chunk_days - 1), F.col("to_date")).alias("chunk_end"))
    )


def known_days(days: DataFrame, manifests: DataFrame, staged_files: DataFrame) -> DataFrame:
    """Add ``fetched`` to rows of (nse_symbol, path): listed in that symbol's manifest or staged."""
    listed = manifest_paths(manifests).withColumn("_listed", F.lit(True))
    staged = staged_files.select("path").distinct().withColumn("_staged", F.lit(True))
    return (
        days.join(listed, ["nse_symbol", "path"], "left")
        .join(staged, "path", "left")
        .withColumn("fetched", F.coalesce("_listed", "_staged", F.lit(False)))
        .drop("_listed", "_staged")
    )


def missing_chunks(chunks: DataFrame, manifests: DataFrame, staged_files: DataFrame) -> DataFrame:
    """Chunks with at least one calendar day neither listed nor staged."""
    days = chunks.select(
        "nse_symbol", "chunk_start", "chunk_end",
        F.explode(F.sequence("chunk_start", "chunk_end")).alias("day"),
    ).withColumn("path", cash_path(F.col("day"), F.col("nse_symbol")))
    return (
        known_days(days, manifests, staged_files)
        .groupBy("nse_symbol", "chunk_start", "chunk_end")
        .agg(F.min(F.col("fetched").cast("int")).alias("_all"))
        .where(F.col("_all") == 0)
        .select("nse_symbol", "chunk_start", "chunk_end")
    )


def planned_days(candidates: DataFrame, ranges: DataFrame, manifests: DataFrame, staged_files: DataFrame,
                 chunk_days: int = 1) -> DataFrame:
    """The candidate symbol-days that fall in a missing request chunk of their symbol's range.

    ``candidates`` holds (nse_symbol, trade_date), e.g. the days landed
    responses cover; ``ranges`` the ok ranges. Each candidate finds its chunk
    arithmetically, so only the chunks that candidates touch are expanded to
    days, never every symbol's whole range. Equals the days of
    ``missing_chunks(date_chunks(ranges))`` that are among the candidates.
    """
    if chunk_days < 1:
        raise ValueError("chunk_days must be >= 1")
    n = int(chunk_days)
    placed = (
        candidates.select("nse_symbol", "trade_date").distinct()
        .join(ranges.where(F.col("from_date") <= F.col("to_date")).select("nse_symbol", "from_date", "to_date"),
              "nse_symbol")
        .where(F.col("trade_date").between(F.col("from_date"), F.col("to_date")))
        .withColumn("chunk_start",
                    F.date_add("from_date", (F.floor(F.datediff("trade_date", "from_date") / n) * n).cast("int")))
        .withColumn("chunk_end", F.least(F.date_add("chunk_start", n - 1), F.col("to_date")))
    )
    chunks = placed.select("nse_symbol", "chunk_start", "chunk_end").distinct()
    missing = missing_chunks(chunks, manifests, staged_files)
    return placed.join(missing, ["nse_symbol", "chunk_start"], "left_semi").select("nse_symbol", "trade_date")


def request_table(missing: DataFrame, symbols: DataFrame) -> DataFrame:
    """The broker request for each missing chunk; the ``Z`` is a literal, no zone conversion."""
    codes = symbols.select("nse_symbol", F.col("breeze_code").alias("stock_code"))
    return missing.join(codes, "nse_symbol", "left").select(
        "nse_symbol", "chunk_start", "stock_code",
        F.lit(INTERVAL).alias("interval"), F.lit(EXCHANGE).alias("exchange_code"), F.lit(PRODUCT).alias("product_type"),
        F.concat(F.date_format("chunk_start", "yyyy-MM-dd"), F.lit("T00:00:00.000Z")).alias("from_text"),
        F.concat(F.date_format("chunk_end", "yyyy-MM-dd"), F.lit("T23:59:59.000Z")).alias("to_text"),
        "chunk_end",
    )


def coverage_gaps(states: DataFrame, manifests: DataFrame, staged_files: DataFrame) -> DataFrame:
    """Calendar days inside completed cash ranges that were never fetched or staged."""
    done = cash_states(states).where(
        (F.col("status") == "completed") & F.col("from_date").isNotNull() & F.col("to_date").isNotNull()
        & (F.col("from_date") <= F.col("to_date"))
    )
    days = done.select("nse_symbol", F.explode(F.sequence("from_date", "to_date")).alias("missing_date")).withColumn(
        "path", cash_path(F.col("missing_date"), F.col("nse_symbol"))
    )
    return known_days(days, manifests, staged_files).where(~F.col("fetched")).select("nse_symbol", "missing_date")


def late_responses(latest_accepted: DataFrame, manifests: DataFrame, staged_files: DataFrame) -> DataFrame:
    """Days of latest accepted responses whose file is already listed or staged."""
    days = latest_accepted.where(F.col("from_date") <= F.col("to_date")).select(
        "response_id", "nse_symbol", "landed_at", F.explode(F.sequence("from_date", "to_date")).alias("trade_date")
    ).withColumn("path", cash_path(F.col("trade_date"), F.col("nse_symbol")))
    return known_days(days, manifests, staged_files).where(F.col("fetched")).select(
        "response_id", "nse_symbol", "trade_date", "landed_at"
    )
