"""Jobs over option chains and over suspect candles of all markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlelake.operators import bars as B
from candlelake.operators import options as O
from candlelake.operators import suspects
from candlelake.plans.bars import DAILY_BARS_SQL
from candlelake.plans.inputs import Inputs


def max_pain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each option chain's open interest per day, and the expiry price at which holders would receive least."""
    inputs = Inputs(spark, data_dir)
    candles = B.all_markets(inputs.candles, inputs.futures, inputs.options).where("market = 'options'")
    return O.max_pain(B.daily_bars(candles))


def implied_volatility(spark: SparkSession, data_dir: str, rate: float = 0.0) -> DataFrame:
    """The implied volatility of every stock option, minute by minute."""
    inputs = Inputs(spark, data_dir)
    return O.implied_volatility(inputs.options, inputs.candles, rate)


def suspect_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose candles can't be right, with the reason, so that they can be fetched again."""
    inputs = Inputs(spark, data_dir)
    return suspects.suspect_candles(inputs.candles, inputs.futures, inputs.options)


# Reference SQL (DuckDB dialect) over the given tables registered under their own names.

MAX_PAIN_SQL = f"""
WITH bars AS ({DAILY_BARS_SQL}),
held AS (
    SELECT symbol AS underlying, expiry_date, trade_date, strike_price, option_type, open_interest FROM bars
    WHERE market = 'options' AND option_type IN ('CE', 'PE') AND open_interest > 0 AND NOT isnan(strike_price)
),
payouts AS (
    SELECT p.underlying, p.expiry_date, p.trade_date, p.strike_price AS price,
           sum(h.open_interest * CASE WHEN h.option_type = 'CE' THEN greatest(p.strike_price - h.strike_price, 0)
                                      ELSE greatest(h.strike_price - p.strike_price, 0) END) AS payout
    FROM (SELECT DISTINCT underlying, expiry_date, trade_date, strike_price FROM held) p
    JOIN held h USING (underlying, expiry_date, trade_date)
    GROUP BY ALL
),
least AS (
    SELECT * FROM payouts
    QUALIFY row_number() OVER (PARTITION BY underlying, expiry_date, trade_date ORDER BY payout, price) = 1
),
sums AS (
    SELECT underlying, expiry_date, trade_date,
           CAST(coalesce(sum(open_interest) FILTER (WHERE option_type = 'CE'), 0) AS BIGINT) AS call_interest,
           CAST(coalesce(sum(open_interest) FILTER (WHERE option_type = 'PE'), 0) AS BIGINT) AS put_interest
    FROM held GROUP BY ALL
)
SELECT underlying, expiry_date, trade_date, call_interest, put_interest,
       put_interest / nullif(call_interest, 0) AS put_call_ratio, price AS max_pain
FROM sums JOIN least USING (underlying, expiry_date, trade_date)
"""

SUSPECT_CANDLES_SQL = """
WITH candles AS (
    SELECT 'cash' AS market, nse_symbol AS symbol, datetime, trade_date, CAST(NULL AS DATE) AS expiry_date,
           open, high, low, close, least(volume, count) AS amount
    FROM cash_candles
    UNION ALL
    SELECT 'futures', stock_code, datetime, NULL, expiry_date, open, high, low, close, least(volume, open_interest)
    FROM futures_lake
    UNION ALL
    SELECT 'options', underlying, datetime, trade_date, expiry_date, open, high, low, close, least(volume, open_interest)
    FROM option_candles
),
checked AS (
    SELECT *, list_bool_and([p > 0 AND NOT isnan(p) AND p IS NOT NULL FOR p IN [open, high, low, close]])
              AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AS priced
    FROM candles
),
found AS (
    SELECT *, 'missing_price' AS reason FROM checked WHERE NOT priced
    UNION ALL SELECT *, 'broken_range' FROM checked
              WHERE priced AND (high < greatest(open, low, close) OR low > least(open, high, close))
    UNION ALL SELECT *, 'negative_amount' FROM checked WHERE amount < 0
    UNION ALL SELECT *, 'off_session' FROM checked
              WHERE CAST(datetime AS TIME) < TIME '09:15:00' OR CAST(datetime AS TIME) > TIME '15:30:00'
    UNION ALL SELECT *, 'after_expiry' FROM checked WHERE CAST(datetime AS DATE) > expiry_date
    UNION ALL SELECT *, 'wrong_date' FROM checked WHERE CAST(datetime AS DATE) <> trade_date
)
SELECT market, symbol, CAST(datetime AS DATE) AS trade_date, reason, count(*) AS candles FROM found GROUP BY ALL
"""
