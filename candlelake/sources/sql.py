"""Name market tables and run user SQL on them with bound parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def market_sql(spark: SparkSession, sql: str, tables: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Register each frame under its name and run ``sql`` with named parameters.

    Parameters are bound by Spark (``:name`` markers), never pasted into the
    text, so user values cannot change the statement.
    """
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})
