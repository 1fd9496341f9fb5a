"""Candles that can't be right, with the reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRICES = ("open", "high", "low", "close")
SYMBOLS = {"cash": "nse_symbol", "futures": "stock_code", "options": "underlying"}


def reasons(columns: list[str]) -> dict[str, Column]:
    """The condition of each reason, for a table with ``columns``. A null value meets no condition but the first."""
    def any_of(conditions: list[Column]) -> Column:
        return reduce(Column.__or__, [F.coalesce(c, F.lit(False)) for c in conditions], F.lit(False))

    moment = F.col("datetime")
    day = F.to_date(moment)
    start = day.cast("timestamp_ntz")
    missing = any_of([F.col(c).isNull() | F.isnan(c) | (F.col(c) <= 0) for c in PRICES])
    found = {
        "missing_price": missing,
        "broken_range": ~missing & ((F.col("high") < F.greatest(*PRICES)) | (F.col("low") > F.least(*PRICES))),
        "negative_amount": any_of([F.col(c) < 0 for c in ("volume", "count", "open_interest") if c in columns]),
        "off_session": (moment < start + F.expr("INTERVAL '09:15' HOUR TO MINUTE"))
        | (moment > start + F.expr("INTERVAL '15:30' HOUR TO MINUTE")),
    }
    if "expiry_date" in columns:
        found["after_expiry"] = day > F.col("expiry_date")
    if "trade_date" in columns:
        found["wrong_date"] = F.col("trade_date") != day
    return found


def suspect_candles(cash: DataFrame, futures: DataFrame, options: DataFrame) -> DataFrame:
    """Number of candles for each market, symbol, day and reason. Only suspects leave the scan, counted before the shuffle."""
    def of(market: str, frame: DataFrame) -> DataFrame:
        named = [F.when(condition, F.lit(reason)) for reason, condition in reasons(frame.columns).items()]
        return frame.select(F.lit(market).alias("market"), F.col(SYMBOLS[market]).alias("symbol"),
                            F.to_date("datetime").alias("trade_date"),
                            F.explode(F.array_compact(F.array(*named))).alias("reason"))

    found = of("cash", cash).unionByName(of("futures", futures)).unionByName(of("options", options))
    return found.groupBy("market", "symbol", "trade_date", "reason").agg(F.count(F.lit(1)).alias("candles"))
