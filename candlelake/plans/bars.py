"""Jobs over minute candles of all markets: daily bars, continuous futures, futures basis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlelake.operators import bars as B
from candlelake.plans.control import LOAD_SYMBOLS_SQL
from candlelake.plans.inputs import Inputs, fresh_lake
from candlelake.session import materialize


def continuous_futures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each underlying's futures as one minute series that moves on when a contract expires."""
    return B.continuous_futures(Inputs(spark, data_dir).futures)


def daily_bars(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Daily bars of every stock, future and option, written as the table ``daily_bars`` of the lake."""
    inputs = Inputs(spark, data_dir)
    bars = B.daily_bars(B.all_markets(inputs.candles, inputs.futures, inputs.options))
    return materialize(bars, f"{lake or fresh_lake(spark, data_dir)}/tables/daily_bars")


def futures_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stock future minute by minute against the latest price of its stock."""
    inputs = Inputs(spark, data_dir)
    return B.futures_basis(inputs.futures, inputs.symbols, inputs.candles)


# Reference SQL (DuckDB dialect) over the given tables registered under their own names.

CONTINUOUS_FUTURES_SQL = """
WITH expiries AS (SELECT DISTINCT stock_code, expiry_date FROM futures_lake WHERE expiry_date IS NOT NULL),
days AS (SELECT DISTINCT stock_code, CAST(datetime AS DATE) AS day FROM futures_lake),
front AS (
    SELECT d.stock_code, d.day, min(e.expiry_date) AS expiry_date
    FROM days d JOIN expiries e ON e.stock_code = d.stock_code AND e.expiry_date >= d.day
    GROUP BY d.stock_code, d.day
),
series AS (
    SELECT l.*, row_number() OVER (
        PARTITION BY l.stock_code, l.datetime
        ORDER BY l.close DESC NULLS LAST, l.open DESC NULLS LAST, l.high DESC NULLS LAST, l.low DESC NULLS LAST,
                 l.volume DESC NULLS LAST, l.open_interest DESC NULLS LAST) AS n
    FROM futures_lake l
    JOIN front f ON f.stock_code = l.stock_code AND f.day = CAST(l.datetime AS DATE) AND f.expiry_date = l.expiry_date
)
SELECT stock_code, datetime, expiry_date, open, high, low, close, volume, open_interest,
       coalesce(lag(expiry_date) OVER (PARTITION BY stock_code ORDER BY datetime) <> expiry_date, false) AS rolled
FROM series WHERE n = 1
"""

DAILY_BARS_SQL = """
WITH candles AS (
    SELECT 'cash' AS market, nse_symbol AS symbol, CAST(NULL AS DATE) AS expiry_date,
           CAST(NULL AS DOUBLE) AS strike_price, CAST(NULL AS VARCHAR) AS option_type, datetime, ingested_at,
           open, high, low, close, volume, CAST(NULL AS BIGINT) AS open_interest
    FROM cash_candles
    UNION ALL
    SELECT 'futures', stock_code, expiry_date, NULL, NULL, datetime, NULL, open, high, low, close, volume, open_interest
    FROM futures_lake
    UNION ALL
    SELECT 'options', underlying, expiry_date, strike_price, upper(option_type), datetime, ingested_at,
           open, high, low, close, volume, open_interest
    FROM option_candles
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY market, symbol, expiry_date, strike_price, option_type, datetime
        ORDER BY ingested_at DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                 low DESC NULLS LAST, volume DESC NULLS LAST, open_interest DESC NULLS LAST) AS n
    FROM candles
)
SELECT market, symbol, expiry_date, strike_price, option_type, CAST(datetime AS DATE) AS trade_date,
       first(open ORDER BY datetime) FILTER (WHERE open IS NOT NULL AND NOT isnan(open)) AS open,
       max(high) FILTER (WHERE NOT isnan(high)) AS high,
       min(low) FILTER (WHERE NOT isnan(low)) AS low,
       last(close ORDER BY datetime) FILTER (WHERE close IS NOT NULL AND NOT isnan(close)) AS close,
       CAST(sum(volume) AS BIGINT) AS volume,
       last(open_interest ORDER BY datetime) FILTER (WHERE open_interest IS NOT NULL) AS open_interest,
       count(*) AS minutes
FROM ranked WHERE n = 1
GROUP BY ALL
"""

FUTURES_BASIS_SQL = f"""
WITH symbols AS ({LOAD_SYMBOLS_SQL}),
futures AS (
    SELECT s.nse_symbol, l.expiry_date, l.datetime, max(l.close) AS futures_close
    FROM futures_lake l JOIN (SELECT DISTINCT nse_symbol, breeze_code FROM symbols) s ON s.breeze_code = l.stock_code
    WHERE l.close IS NULL OR NOT isnan(l.close)
    GROUP BY s.nse_symbol, l.expiry_date, l.datetime
),
spot AS (
    SELECT nse_symbol, datetime, close FROM cash_candles
    WHERE close IS NULL OR NOT isnan(close)
    QUALIFY row_number() OVER (PARTITION BY nse_symbol, datetime
                               ORDER BY ingested_at DESC NULLS LAST, close DESC NULLS LAST) = 1
)
SELECT f.nse_symbol, f.expiry_date, f.datetime, f.futures_close,
       CASE WHEN CAST(s.datetime AS DATE) = CAST(f.datetime AS DATE) THEN s.datetime END AS spot_time,
       CASE WHEN CAST(s.datetime AS DATE) = CAST(f.datetime AS DATE) THEN s.close END AS spot_close,
       f.futures_close - CASE WHEN CAST(s.datetime AS DATE) = CAST(f.datetime AS DATE) THEN s.close END AS basis
FROM futures f ASOF LEFT JOIN spot s ON s.nse_symbol = f.nse_symbol AND f.datetime >= s.datetime
"""
