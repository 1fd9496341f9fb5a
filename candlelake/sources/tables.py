"""Read the tables of a data folder, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlelake.schemas import INPUT_DDL


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One given table (``symbol_master``, ``cash_candles``, ...) of ``data_dir``."""
    if name not in INPUT_DDL:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(INPUT_DDL)}")
    return spark.read.schema(INPUT_DDL[name]).parquet(table_path(data_dir, name))
