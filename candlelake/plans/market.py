"""Futures and options jobs: lake scans, contract spans, option chains, table loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.operators import analytics as A
from candlelake.operators import conform as K
from candlelake.operators import uploads as U
from candlelake.plans.inputs import Inputs, fresh_lake
from candlelake.sinks import changes
from candlelake.sinks import logs as L
from candlelake.sinks import tables as T
from candlelake.sources import files as S
from candlelake.sources.sql import market_sql as run_sql
from candlelake.sources.tables import table_path

DEFAULT_UNDERLYING = "VARNA50"


def scan_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole raw futures lake (a file or a tree of Parquet files) as one table."""
    return S.scan_lake(spark, table_path(data_dir, "futures_lake"))


def candle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in the futures lake."""
    return A.candle_count(scan_lake(spark, data_dir))


def default_stock_code(lake: DataFrame) -> str | None:
    """The stock code with the most rows, ties to the smallest."""
    row = A.busiest(lake, "stock_code").first()
    return row[0] if row else None


def expiry_bounds(spark: SparkSession, data_dir: str, stock_code: str | None = None) -> DataFrame:
    """Per futures expiry of one underlying: first and last trade, days traded."""
    lake = scan_lake(spark, data_dir)
    code = stock_code if stock_code is not None else default_stock_code(lake)
    return A.expiry_bounds(lake, code)


def expiry_bounds_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last trade and days traded of every futures contract."""
    return A.expiry_bounds_all(scan_lake(spark, data_dir))


def intraday_pages(spark: SparkSession, data_dir: str, page_minutes: int = 1000) -> DataFrame:
    """Each futures contract's traded span cut into request pages."""
    return A.intraday_pages(scan_lake(spark, data_dir), page_minutes)


def conform_futures(spark: SparkSession, data_dir: str, ingested_at: dt.datetime = K.DEFAULT_INGESTED_AT) -> DataFrame:
    """Raw futures rows as the twelve declared futures columns."""
    return K.conform_futures(scan_lake(spark, data_dir), ingested_at)


def conform_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option candles as the fourteen declared option columns."""
    return K.conform_options(Inputs(spark, data_dir).options)


def cluster_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option candles in the declared table order (range-distributed, sorted)."""
    ordered = [F.col(c).asc_nulls_last() for c in T.OPTIONS.sort]
    return conform_options(spark, data_dir).orderBy(*ordered)


def default_expiry(options: DataFrame, underlying: str):
    """The underlying's expiry with the most rows, ties to the earliest."""
    row = (
        options.where((F.col("underlying") == underlying) & F.col("expiry_date").isNotNull())
        .groupBy("expiry_date").count()
        .orderBy(F.col("count").desc(), F.col("expiry_date").asc())
        .first()
    )
    return row[0] if row else None


def option_chain(spark: SparkSession, data_dir: str, underlying: str = DEFAULT_UNDERLYING,
                 expiry_date: dt.date | None = None) -> DataFrame:
    """One chain's minutes: close, volume, open interest per strike and type, ordered."""
    options = Inputs(spark, data_dir).options
    expiry = expiry_date if expiry_date is not None else default_expiry(options, underlying)
    return A.option_chain(options, underlying, expiry)


def option_close_pivot(spark: SparkSession, data_dir: str, underlying: str = DEFAULT_UNDERLYING,
                       expiry_date: dt.date | None = None) -> DataFrame:
    """Mean close per minute, strike and type: the cells of the close-by-strike pivot."""
    options = Inputs(spark, data_dir).options
    expiry = expiry_date if expiry_date is not None else default_expiry(options, underlying)
    return A.option_close_pivot(A.chain_rows(options, underlying, expiry))


def option_close_wide(spark: SparkSession, data_dir: str, underlying: str = DEFAULT_UNDERLYING,
                      expiry_date: dt.date | None = None) -> DataFrame:
    """The wide pivot: one row per minute, one column per strike and type."""
    return A.option_close_wide(option_close_pivot(spark, data_dir, underlying, expiry_date))


def duplicate_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol-minutes the staged cash candles hold more than once."""
    return A.duplicate_candles(Inputs(spark, data_dir).candles)


def misfiled_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged files holding rows of another trade date."""
    return A.misfiled_candles(Inputs(spark, data_dir).candles)


def _load(spark: SparkSession, rows: DataFrame, spec: T.TableSpec, lake: str, loaded_at: dt.datetime) -> DataFrame:
    changes.finish(spark, lake, spec)
    path = T.current_location(spark, lake, spec)
    T.write_table(rows, spec, path, mode="overwrite")
    changes.fill(spark, lake, spec, rows)
    changes.register(spark, lake, spec)
    L.append_load_log(U.rows_lineage(rows), lake, spec.market_type, loaded_at)
    return changes.in_few_tasks(T.read_written(spark, spec, path), lake, spec)


def load_futures_table(spark: SparkSession, data_dir: str, lake: str | None = None,
                       ingested_at: dt.datetime = K.DEFAULT_INGESTED_AT) -> DataFrame:
    """Load the raw futures lake into the futures table, partitioned and sorted; reruns replace."""
    lake = lake or fresh_lake(spark, data_dir)
    rows = conform_futures(spark, data_dir, ingested_at)
    return _load(spark, rows, T.FUTURE, lake, ingested_at)


def load_options_table(spark: SparkSession, data_dir: str, lake: str | None = None,
                       loaded_at: dt.datetime = K.DEFAULT_INGESTED_AT) -> DataFrame:
    """Load the option candles into the options table, partitioned and sorted; reruns replace."""
    lake = lake or fresh_lake(spark, data_dir)
    return _load(spark, conform_options(spark, data_dir), T.OPTIONS, lake, loaded_at)


# Example query over the named market tables: busiest futures contracts from a date on.
MARKET_SQL_EXAMPLE = """
SELECT stock_code, expiry_date, count(*) AS candles, min(datetime) AS first_transaction,
       max(datetime) AS last_transaction
FROM futures_lake
WHERE datetime >= :since
GROUP BY stock_code, expiry_date
"""


def market_sql(spark: SparkSession, data_dir: str, sql: str = MARKET_SQL_EXAMPLE, args: dict | None = None) -> DataFrame:
    """Name the futures, options and cash candle tables and run ``sql`` with bound parameters."""
    inputs = Inputs(spark, data_dir)
    tables = {"futures_lake": inputs.futures, "option_candles": inputs.options, "cash_candles": inputs.candles}
    return run_sql(spark, sql, tables, args if args is not None else {"since": dt.datetime(2024, 7, 1)})


# Reference SQL (DuckDB dialect) stating what each query above returns, over the
# given tables registered as views under their own names. The tests compare the
# Spark jobs with these on the sample data.

BUSIEST_STOCK_CODE_SQL = """
SELECT stock_code FROM futures_lake WHERE stock_code IS NOT NULL
GROUP BY stock_code ORDER BY count(*) DESC, stock_code ASC LIMIT 1
"""

EXPIRY_BOUNDS_SQL = f"""
SELECT expiry_date, min(datetime) AS first_transaction, max(datetime) AS last_transaction,
       count(DISTINCT CAST(datetime AS DATE)) AS total_trading_days
FROM futures_lake
WHERE stock_code = ({BUSIEST_STOCK_CODE_SQL})
GROUP BY expiry_date
"""

EXPIRY_BOUNDS_ALL_SQL = """
SELECT stock_code, expiry_date, min(datetime) AS first_transaction, max(datetime) AS last_transaction,
       count(DISTINCT CAST(datetime AS DATE)) AS total_trading_days
FROM futures_lake
GROUP BY stock_code, expiry_date
"""

CANDLE_COUNT_SQL = "SELECT count(*) AS candle_count FROM futures_lake"

SCAN_LAKE_SQL = """
SELECT datetime, stock_code, exchange_code, product_type, expiry_date, open, high, low, close, volume, open_interest
FROM futures_lake
"""

CONFORM_FUTURES_SQL = """
SELECT datetime, CAST(datetime AS DATE) AS trade_date, stock_code AS underlying, exchange_code AS exchange,
       expiry_date, open, high, low, close, volume, open_interest,
       TIMESTAMP '2025-07-01 00:00:00' AS ingested_at
FROM futures_lake
"""

CONFORM_OPTIONS_SQL = """
SELECT datetime, trade_date, underlying, exchange, expiry_date, strike_price, option_type,
       open, high, low, close, volume, open_interest, ingested_at
FROM option_candles
"""

DEFAULT_CHAIN_SQL = """
SELECT expiry_date FROM option_candles WHERE underlying = 'VARNA50' AND expiry_date IS NOT NULL
GROUP BY expiry_date ORDER BY count(*) DESC, expiry_date ASC LIMIT 1
"""

OPTION_CHAIN_SQL = f"""
SELECT datetime, strike_price, option_type, close, volume, open_interest
FROM option_candles
WHERE underlying = 'VARNA50' AND expiry_date = ({DEFAULT_CHAIN_SQL})
ORDER BY datetime NULLS LAST, strike_price NULLS LAST, option_type NULLS LAST
"""

OPTION_CLOSE_PIVOT_SQL = f"""
SELECT datetime, strike_price, option_type, avg(close) AS mean_close
FROM option_candles
WHERE underlying = 'VARNA50' AND expiry_date = ({DEFAULT_CHAIN_SQL})
  AND close IS NOT NULL AND NOT isnan(close)
  AND datetime IS NOT NULL AND strike_price IS NOT NULL AND option_type IS NOT NULL
GROUP BY datetime, strike_price, option_type
"""

DUPLICATE_CANDLES_SQL = """
SELECT nse_symbol, datetime, sum(n) AS copies, count(*) AS versions
FROM (
    SELECT nse_symbol, datetime, open, high, low, close, volume, "count", count(*) AS n
    FROM cash_candles
    GROUP BY nse_symbol, datetime, open, high, low, close, volume, "count"
)
GROUP BY nse_symbol, datetime
HAVING sum(n) > 1
"""

MISFILED_CANDLES_SQL = """
WITH dated AS (
    SELECT source_path, trade_date,
           try_cast(regexp_extract(source_path, '(\\d{4})/(\\d{2})/(\\d{2})/[^/]*$', 1) || '-' ||
                    regexp_extract(source_path, '(\\d{4})/(\\d{2})/(\\d{2})/[^/]*$', 2) || '-' ||
                    regexp_extract(source_path, '(\\d{4})/(\\d{2})/(\\d{2})/[^/]*$', 3) AS DATE) AS path_date
    FROM cash_candles
)
SELECT source_path, trade_date,
       regexp_replace(regexp_extract(source_path, '([^/]*)$', 1), '\\.parquet$', '') AS nse_symbol,
       path_date, count(*) AS row_count
FROM dated
WHERE trade_date IS DISTINCT FROM path_date
GROUP BY source_path, trade_date, path_date
"""

INTRADAY_PAGES_SQL = """
WITH spans AS (
    SELECT stock_code, expiry_date, min(datetime) AS s, max(datetime) AS e
    FROM futures_lake GROUP BY stock_code, expiry_date
)
SELECT stock_code, expiry_date, CAST(n AS INTEGER) AS page_no,
       s + n * INTERVAL 1000 MINUTE AS page_start,
       least(s + (n + 1) * INTERVAL 1000 MINUTE, e) AS page_end
FROM spans, range(0, CAST(ceil(epoch(e - s) / 60000.0) AS BIGINT)) AS t(n)
WHERE s < e
"""
