"""Futures and options questions, and candle quality reports.

Aggregations group on the question's keys and let Spark combine partial
aggregates on the map side, so a hot underlying or symbol costs one row per
key and task before the shuffle, never a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.functions.paths import path_date, path_symbol


def candle_count(lake: DataFrame) -> DataFrame:
    """Number of rows, repeats and rows with nulls included."""
    return lake.agg(F.count(F.lit(1)).alias("candle_count"))


def busiest(frame: DataFrame, key: str) -> DataFrame:
    """The value of ``key`` with the most rows, ties to the smallest: a one-row frame."""
    return (
        frame.where(F.col(key).isNotNull())
        .groupBy(key).count()
        .orderBy(F.col("count").desc(), F.col(key).asc())
        .limit(1)
        .select(key)
    )


def _trade_span(frame: DataFrame, keys: list[str]) -> DataFrame:
    # Distinct trading days are counted by grouping on (keys, day) first, so the
    # day count needs no distinct-aggregate expansion over the raw rows.
    per_day = frame.groupBy(*keys, F.to_date("datetime").alias("_day")).agg(
        F.min("datetime").alias("first_transaction"), F.max("datetime").alias("last_transaction")
    )
    return per_day.groupBy(*keys).agg(
        F.min("first_transaction").alias("first_transaction"),
        F.max("last_transaction").alias("last_transaction"),
        F.count("_day").alias("total_trading_days"),
    )


def expiry_bounds(lake: DataFrame, stock_code: str) -> DataFrame:
    """Per expiry of one underlying: first and last trade, and days traded."""
    return _trade_span(lake.where(F.col("stock_code") == stock_code), ["expiry_date"])


def expiry_bounds_all(lake: DataFrame) -> DataFrame:
    """First and last trade and days traded for every (stock_code, expiry_date)."""
    return _trade_span(lake, ["stock_code", "expiry_date"])


def chain_rows(options: DataFrame, underlying: str, expiry_date) -> DataFrame:
    """Every minute's close, volume and open interest per strike and type, in no order."""
    own = (F.col("underlying") == underlying) & (F.col("expiry_date") == F.lit(expiry_date).cast("date"))
    return options.where(own).select("datetime", "strike_price", "option_type", "close", "volume", "open_interest")


def option_chain(options: DataFrame, underlying: str, expiry_date) -> DataFrame:
    """``chain_rows`` in chain order."""
    return chain_rows(options, underlying, expiry_date).orderBy(
        *[F.col(c).asc_nulls_last() for c in ("datetime", "strike_price", "option_type")])


def option_close_pivot(chain: DataFrame) -> DataFrame:
    """Mean close per (datetime, strike, type): the non-empty cells of the pivot."""
    return (
        chain.where(
            F.col("close").isNotNull() & ~F.isnan("close")
            & F.col("datetime").isNotNull() & F.col("strike_price").isNotNull() & F.col("option_type").isNotNull()
        )
        .groupBy("datetime", "strike_price", "option_type")
        .agg(F.avg("close").alias("mean_close"))
    )


def pivot_label(strike: F.Column, option_type: F.Column) -> F.Column:
    """Column label of a (strike, type) pair, free of dots: ``21000_CE``, ``21000p5_PE``.

    Column names don't tell case apart, so a type not in upper case says so: ``21000_PE_lower``.
    """
    text = F.regexp_replace(F.regexp_replace(strike.cast("string"), r"\.0$", ""), r"\.", "p")
    upper = F.upper(option_type)
    case = F.when(option_type == upper, "").when(option_type == F.lower(option_type), "_lower").otherwise(
        F.concat(F.lit("_mixed_"), F.hex(option_type)))
    return F.concat(text, F.lit("_"), upper, case)


def option_close_wide(cells: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """The wide layout: one row per datetime, one column per (strike, type) label.

    Pass ``labels`` to fix the columns; otherwise Spark finds the distinct
    labels first (one small aggregate, bounded by the chain's strikes).
    """
    labelled = cells.withColumn("label", pivot_label(F.col("strike_price"), F.col("option_type")))
    grouped = labelled.groupBy("datetime")
    pivoted = grouped.pivot("label", labels) if labels is not None else grouped.pivot("label")
    return pivoted.agg(F.first("mean_close"))


def duplicate_candles(candles: DataFrame) -> DataFrame:
    """Symbol-minutes held more than once: copies, and distinct value versions."""
    values = ["open", "high", "low", "close", "volume", "count"]
    # Dealt by minute once; both groupings then find their rows in place.
    dealt = candles.select("nse_symbol", "datetime", *values).repartition("nse_symbol", "datetime")
    per_version = dealt.groupBy("nse_symbol", "datetime", *values).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy("nse_symbol", "datetime")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
    )


def misfiled_candles(candles: DataFrame) -> DataFrame:
    """Rows whose trade date differs from the date of the file they sit in."""
    dated = candles.select("source_path", "trade_date", path_date(F.col("source_path")).alias("path_date"))
    return (
        dated.where(~F.col("trade_date").eqNullSafe(F.col("path_date")))
        .groupBy("source_path", "trade_date", "path_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("source_path", "trade_date", path_symbol(F.col("source_path")).alias("nse_symbol"),
                "path_date", "row_count")
    )


def intraday_pages(lake: DataFrame, page_minutes: int = 1000) -> DataFrame:
    """Each contract's traded span cut into pages of ``page_minutes`` one-minute candles.

    Pages start at the first trade and every ``page_minutes`` after, while
    the start is before the last trade; neighbouring pages share a boundary.
    """
    if page_minutes < 1:
        raise ValueError("page_minutes must be >= 1")
    step = F.expr(f"INTERVAL {int(page_minutes)} MINUTES")
    spans = lake.groupBy("stock_code", "expiry_date").agg(
        F.min("datetime").alias("start"), F.max("datetime").alias("end")
    ).where(F.col("start") < F.col("end"))
    return (
        spans.select("stock_code", "expiry_date", "end",
                     F.posexplode(F.sequence("start", "end", step)).alias("page_no", "page_start"))
        .where(F.col("page_start") < F.col("end"))
        .select("stock_code", "expiry_date", F.col("page_no").cast("int").alias("page_no"), "page_start",
                F.least(F.col("page_start") + step, F.col("end")).alias("page_end"))
    )
