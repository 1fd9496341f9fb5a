"""Staged day-file names: ``data/cash/YYYY/MM/DD/SYMBOL.parquet``.

A file's identity is its plain path text; it is compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CASH_PREFIX = "data/cash/"
_DATED = r"(\d{4})/(\d{2})/(\d{2})/[^/]*$"


def cash_path(trade_date: Column, nse_symbol: Column) -> Column:
    """The staged path of one symbol-day."""
    return F.concat(F.lit(CASH_PREFIX), F.date_format(trade_date, "yyyy/MM/dd"), F.lit("/"), nse_symbol, F.lit(".parquet"))


def path_date(path: Column) -> Column:
    """The date spelled by the three folders before the file name."""
    text = F.concat_ws(
        "-", F.regexp_extract(path, _DATED, 1), F.regexp_extract(path, _DATED, 2), F.regexp_extract(path, _DATED, 3)
    )
    return F.when(path.rlike(_DATED), text.try_cast("date"))


def path_symbol(path: Column) -> Column:
    """The file name without ``.parquet``."""
    return F.regexp_replace(F.regexp_extract(path, r"([^/]*)$", 1), r"\.parquet$", "")
