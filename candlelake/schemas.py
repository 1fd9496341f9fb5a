"""Declared schemas: the given input tables and the tables the jobs write.

Column order is part of each table definition; readers always pass a schema and never
infer one, so a symbol such as ``007`` stays text and timestamps stay wall-clock.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

CASH_COLUMNS = (
    "datetime", "trade_date", "nse_symbol", "exchange_code", "product_type",
    "open", "high", "low", "close", "volume", "count", "ingested_at",
)
FUTURE_COLUMNS = (
    "datetime", "trade_date", "underlying", "exchange", "expiry_date",
    "open", "high", "low", "close", "volume", "open_interest", "ingested_at",
)
OPTION_COLUMNS = (
    "datetime", "trade_date", "underlying", "exchange", "expiry_date", "strike_price", "option_type",
    "open", "high", "low", "close", "volume", "open_interest", "ingested_at",
)
STATE_COLUMNS = (
    "market_type", "nse_symbol", "status", "from_date", "to_date", "row_count",
    "local_path", "r2_prefix", "error", "started_at", "completed_at", "updated_at",
)

CASH_DDL = (
    "datetime TIMESTAMP_NTZ, trade_date DATE, nse_symbol STRING, exchange_code STRING, product_type STRING, "
    "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, count BIGINT, ingested_at TIMESTAMP_NTZ"
)
FUTURE_DDL = (
    "datetime TIMESTAMP_NTZ, trade_date DATE, underlying STRING, exchange STRING, expiry_date DATE, "
    "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, open_interest BIGINT, ingested_at TIMESTAMP_NTZ"
)
OPTION_DDL = (
    "datetime TIMESTAMP_NTZ, trade_date DATE, underlying STRING, exchange STRING, expiry_date DATE, "
    "strike_price DOUBLE, option_type STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume BIGINT, open_interest BIGINT, ingested_at TIMESTAMP_NTZ"
)
STATE_DDL = (
    "market_type STRING, nse_symbol STRING, status STRING, from_date DATE, to_date DATE, row_count BIGINT, "
    "local_path STRING, r2_prefix STRING, error STRING, started_at TIMESTAMP_NTZ, completed_at TIMESTAMP_NTZ, "
    "updated_at TIMESTAMP_NTZ"
)
# Changes of sync state, in the order of ``seq`` for each key.
TRANSITION_DDL = (
    "market_type STRING, nse_symbol STRING, seq BIGINT, kind STRING, status STRING, from_date DATE, "
    "to_date DATE, row_count BIGINT, local_path STRING, r2_prefix STRING, error STRING, "
    "started_at TIMESTAMP_NTZ, completed_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)
MANIFEST_DDL = (
    "nse_symbol STRING, breeze_code STRING, from_date DATE, to_date DATE, "
    "fetched_files ARRAY<STRING>, uploaded_files ARRAY<STRING>"
)
LOAD_LOG_DDL = (
    "market_type STRING, nse_symbol STRING, batch_no INT, trade_date_from DATE, trade_date_to DATE, "
    "source_paths STRING, write_mode STRING, file_count BIGINT, row_count BIGINT, loaded_at TIMESTAMP_NTZ, "
    "change_no BIGINT"
)
REJECT_DDL = "job STRING, response_id BIGINT, nse_symbol STRING, record_pos INT, reject_reason STRING, raw STRING"

# The tables a data folder holds, one Parquet file or folder per name.
INPUT_DDL = {
    "symbol_master": "nse_symbol STRING, breeze_code STRING, nse_company_name STRING, listing_date STRING, isin STRING",
    "sync_states": (
        "market_type STRING, nse_symbol STRING, status STRING, from_date STRING, to_date STRING, row_count BIGINT, "
        "local_path STRING, r2_prefix STRING, error STRING, started_at STRING, completed_at STRING, updated_at STRING"
    ),
    "sync_transitions": (
        "market_type STRING, nse_symbol STRING, seq BIGINT, status STRING, from_date DATE, to_date DATE, "
        "row_count BIGINT, local_path STRING, r2_prefix STRING, error STRING, changed_at TIMESTAMP_NTZ"
    ),
    "sync_manifests": MANIFEST_DDL,
    "staged_files": "path STRING, modified_at TIMESTAMP_NTZ, length BIGINT",
    "snapshot_summaries": (
        "snapshot_id BIGINT, parent_snapshot_id BIGINT, table_name STRING, committed_at TIMESTAMP_NTZ, "
        "operation STRING, summary MAP<STRING, STRING>"
    ),
    "provider_responses": (
        "response_id BIGINT, nse_symbol STRING, exchange_code STRING, product_type STRING, from_date DATE, "
        "to_date DATE, payload STRING, landed_at TIMESTAMP_NTZ"
    ),
    "cash_candles": CASH_DDL + ", source_path STRING",
    "futures_lake": (
        "datetime TIMESTAMP_NTZ, stock_code STRING, exchange_code STRING, product_type STRING, expiry_date DATE, "
        "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, open_interest BIGINT"
    ),
    "option_candles": OPTION_DDL,
}


def struct_of(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)
