"""File-tree sources: the raw futures lake, staged day files and their listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.functions.paths import path_date, path_symbol
from candlelake.schemas import CASH_COLUMNS, INPUT_DDL


def scan_lake(spark: SparkSession, root: str, ddl: str = INPUT_DDL["futures_lake"]) -> DataFrame:
    """Every Parquet file under ``root``, at any depth, as one table.

    Recursive lookup ignores ``key=value`` folder names, so columns come only
    from the files and the declared schema.
    """
    return (
        spark.read.schema(ddl)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(root)
    )


def scan_staged(candles: DataFrame, paths: DataFrame) -> DataFrame:
    """Candles of the chosen staged files (``paths.path``), repeats kept, not re-dated."""
    wanted = paths.select(F.col("path").alias("source_path")).distinct()
    return candles.join(wanted, "source_path", "left_semi").select(*CASH_COLUMNS, "source_path")


def file_row_counts(candles: DataFrame) -> DataFrame:
    """Rows per ``source_path``; aggregated before any join so only counts move."""
    return candles.groupBy("source_path").agg(F.count(F.lit(1)).alias("row_count"))


def staged_inventory(staged_files: DataFrame, candles: DataFrame) -> DataFrame:
    """Every listed staged file with its date, symbol, row count (0 when none) and size."""
    listed = staged_files.groupBy("path").agg(F.max("length").alias("length"))
    counts = file_row_counts(candles).withColumnRenamed("source_path", "path")
    return listed.join(counts, "path", "left").select(
        "path",
        path_date(F.col("path")).alias("trade_date"),
        path_symbol(F.col("path")).alias("nse_symbol"),
        F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count"),
        "length",
    )
