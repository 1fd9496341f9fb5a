"""Measures of option chains: open interest with its max pain, and implied volatility."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from candlelake.operators.bars import VALUES, best_row, with_latest_price

LEAST_MARGIN = 0.01  # nearer to a limit of the option's price, the price's own rounding decides the volatility
YEAR_SECONDS = 365 * 24 * 3600
CLOSING = "INTERVAL '15:30' HOUR TO MINUTE"

erfc = np.vectorize(math.erfc, otypes=[float])


def max_pain(bars: DataFrame) -> DataFrame:
    """Open interest of each chain and day from ``daily_bars``, with the price at which holders would receive least.

    The payout at each strike follows from running sums over the strikes below and above it, so that no two strikes are
    paired. A window holds the strikes of one chain on one day.
    """
    chain = ["underlying", "expiry_date", "trade_date"]
    interest = F.col("open_interest")

    def of(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("option_type") == kind, interest)), F.lit(0))

    strikes = bars.where((F.col("market") == "options") & F.col("option_type").isin("CE", "PE") & (interest > 0)
                         & ~F.isnan("strike_price")).groupBy(
        F.col("symbol").alias("underlying"), "expiry_date", "trade_date", "strike_price").agg(
        of("CE").alias("calls"), of("PE").alias("puts"))
    strike = F.col("strike_price")
    below = Window.partitionBy(*chain).orderBy("strike_price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    above = Window.partitionBy(*chain).orderBy("strike_price").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    payout = (strike * F.sum("calls").over(below) - F.sum(F.col("calls") * strike).over(below)
              + F.sum(F.col("puts") * strike).over(above) - strike * F.sum("puts").over(above))
    found = strikes.withColumn("payout", F.round(payout, 4)).groupBy(*chain).agg(
        F.sum("calls").alias("call_interest"), F.sum("puts").alias("put_interest"),
        F.min(F.when(strike.isNotNull(), F.struct("payout", "strike_price"))).alias("least"))
    calls = F.col("call_interest")
    return found.select(*chain, "call_interest", "put_interest",
                        F.when(calls > 0, F.col("put_interest") / calls).alias("put_call_ratio"),
                        F.col("least.strike_price").alias("max_pain"))


def time_value(spot: np.ndarray, strike: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Black-Scholes price of the option that is out of the money, of call and put; ``strike`` is discounted.

    ``spread`` is the volatility times the square root of the time left.
    """
    low, high = np.minimum(spot, strike), np.maximum(spot, strike)
    middle = np.log(low / high) / spread
    return (low * erfc(-(middle + spread / 2) / math.sqrt(2)) - high * erfc(-(middle - spread / 2) / math.sqrt(2))) / 2


def solved_spread(spot: np.ndarray, strike: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The ``spread`` at which ``time_value`` is ``value``, by halving a range of its logarithm."""
    low, high = np.full(len(value), math.log(1e-12)), np.full(len(value), math.log(100.0))
    for _ in range(24):  # leaves 2e-6 of the range's 32
        middle = (low + high) / 2
        under = time_value(spot, strike, np.exp(middle)) < value
        low, high = np.where(under, middle, low), np.where(under, high, middle)
    return np.exp((low + high) / 2)


@F.pandas_udf(DoubleType())
def spread_of(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for spot, strike, value in parts:
        out = np.full(len(value), np.nan)
        known = value.notna().to_numpy()
        out[known] = solved_spread(*(part.to_numpy(dtype=float)[known] for part in (spot, strike, value)))
        yield pd.Series(out)  # NaN becomes null


def implied_volatility(options: DataFrame, cash: DataFrame, rate: float = 0.0) -> DataFrame:
    """Every option minute with the latest price of its stock and the yearly volatility that explains its close.

    The volatility is null where a value is missing or not above 0, after expiry, and where the close is within 0.01 of
    what the option costs without any volatility or with endless volatility. ``rate`` is yearly and continuous.
    """
    contract = ["underlying", "expiry_date", "strike_price", "option_type", "datetime"]
    own = options.withColumn("option_type", F.upper("option_type")).where(F.col("option_type").isin("CE", "PE"))
    own = own.groupBy(*contract).agg(best_row("ingested_at", *VALUES)).select(*contract, F.col("best.close").alias("close"))
    # Prices are looked up once for each minute of an underlying, not for each of its contracts.
    minutes = own.select(F.col("underlying").alias("nse_symbol"), "datetime").distinct()
    spots = with_latest_price(minutes, cash).select(
        F.col("nse_symbol").alias("underlying"), "datetime", F.col("spot.close").alias("spot"))
    own = own.join(spots, ["underlying", "datetime"], "left")

    close, spot = F.col("close"), F.col("spot")
    expiry = F.col("expiry_date").cast("timestamp_ntz") + F.expr(CLOSING)
    years = F.timestamp_diff("SECOND", F.col("datetime"), expiry) / YEAR_SECONDS
    strike = F.col("strike_price") * F.exp(-F.lit(rate) * years)
    is_call = F.col("option_type") == "CE"
    least = F.greatest(F.when(is_call, spot - strike).otherwise(strike - spot), F.lit(0.0))
    most = F.when(is_call, spot).otherwise(strike)
    usable = F.lit(True)
    for value in (close, spot, F.col("strike_price"), years):
        usable = usable & (value > 0) & ~F.isnan(value)
    usable = usable & (close > least + LEAST_MARGIN) & (close < most - LEAST_MARGIN)
    spread = spread_of(spot, strike, F.when(usable, close - least))
    return own.select(*contract, "close", "spot", (spread / F.when(usable, F.sqrt(years))).alias("implied_vol"))
