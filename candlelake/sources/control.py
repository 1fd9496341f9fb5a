"""Typed control tables: symbol master, sync state and resume manifests.

Invalid rows are not dropped silently: each loader returns the typed rows and
a rejects frame with the reason and the row as JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake.functions.dates import date_ok, is_blank, parse_date, parse_timestamp, timestamp_ok
from candlelake.schemas import STATE_COLUMNS

MARKET_TYPES = ("cash", "futures", "options")
STATUSES = ("in_progress", "completed", "failed")
_STATE_DATES = ("from_date", "to_date")
_STATE_TIMES = ("started_at", "completed_at", "updated_at")


def _missing(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def _rejects(raw: DataFrame, reason: Column, job: str, symbol: str = "nse_symbol") -> DataFrame:
    return raw.where(reason.isNotNull()).select(
        F.lit(job).alias("job"),
        F.lit(None).cast("bigint").alias("response_id"),
        F.col(symbol).alias("nse_symbol"),
        F.lit(None).cast("int").alias("record_pos"),
        reason.alias("reject_reason"),
        F.to_json(F.struct(*[F.col(c) for c in raw.columns])).alias("raw"),
    )


def _typed_date(c: str) -> Column:
    return F.when(~is_blank(F.col(c)), parse_date(F.col(c))).alias(c)


def _typed_time(c: str) -> Column:
    return F.when(~is_blank(F.col(c)), parse_timestamp(F.col(c))).alias(c)


def symbol_reason(raw: DataFrame) -> Column:
    return (
        F.when(_missing("nse_symbol"), F.lit("missing_symbol"))
        .when(_missing("breeze_code"), F.lit("missing_breeze_code"))
        .when(~date_ok(F.col("listing_date")), F.lit("bad_listing_date"))
    )


def load_symbols(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid symbols with a DATE listing_date, rejects).

    Valid: symbol and broker code non-null and non-empty, and a listing date
    that is blank or reads by the project's date rules. Text columns are
    copied unchanged; symbols differing only in case are separate rows.
    """
    reason = symbol_reason(raw)
    valid = raw.where(reason.isNull()).select(
        "nse_symbol", "breeze_code", "nse_company_name", _typed_date("listing_date"), "isin"
    )
    return valid, _rejects(raw, reason, "load_symbols")


def state_reason(raw: DataFrame) -> Column:
    reason = (
        F.when(~F.col("market_type").isin(*MARKET_TYPES) | F.col("market_type").isNull(), F.lit("bad_market_type"))
        .when(~F.col("status").isin(*STATUSES) | F.col("status").isNull(), F.lit("bad_status"))
    )
    for c in _STATE_DATES:
        reason = reason.when(~date_ok(F.col(c)), F.lit(f"bad_{c}"))
    for c in _STATE_TIMES:
        reason = reason.when(~timestamp_ok(F.col(c)), F.lit(f"bad_{c}"))
    return reason


def load_sync_state(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed state rows, rejects).

    Valid: market and status exactly in their enums, dates and times blank
    or readable. Blank becomes null; times drop any offset unconverted.
    Rows that repeat a key all stay; ``latest_states`` picks one for planning.
    """
    reason = state_reason(raw)
    typed = raw.where(reason.isNull()).select(
        "market_type", "nse_symbol", "status",
        *[_typed_date(c) for c in _STATE_DATES],
        "row_count", "local_path", "r2_prefix", "error",
        *[_typed_time(c) for c in _STATE_TIMES],
    )
    return typed.select(*STATE_COLUMNS), _rejects(raw, reason, "load_sync_state")


def latest_states(states: DataFrame) -> DataFrame:
    """The row updated last for each market and symbol, so that joins on state never multiply rows."""
    w = Window.partitionBy("market_type", "nse_symbol").orderBy(
        F.col("updated_at").desc_nulls_last(), F.col("started_at").desc_nulls_last(),
        F.col("status"), F.col("from_date").desc_nulls_last(), F.col("to_date").desc_nulls_last(),
    )
    known = states.where(F.col("nse_symbol").isNotNull())
    return known.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").select(*STATE_COLUMNS)


def load_manifests(raw: DataFrame) -> DataFrame:
    """All resume manifests; a null file list becomes an empty list."""
    empty = F.array().cast("array<string>")
    return raw.select(
        "nse_symbol", "breeze_code", "from_date", "to_date",
        F.coalesce("fetched_files", empty).alias("fetched_files"),
        F.coalesce("uploaded_files", empty).alias("uploaded_files"),
    )


def manifest_paths(manifests: DataFrame, column: str = "fetched_files") -> DataFrame:
    """Distinct (nse_symbol, path) pairs of a manifest file list."""
    return manifests.select("nse_symbol", F.explode(column).alias("path")).distinct()
