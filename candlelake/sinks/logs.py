"""Append-only side tables: load lineage, rejects, state transitions, manifests."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.schemas import (LOAD_LOG_DDL, MANIFEST_DDL, REJECT_DDL, STATE_COLUMNS, STATE_DDL, TRANSITION_DDL,
                                struct_of)

SUMMARY_RUNS = 50


def _path(lake: str, name: str) -> str:
    return f"{lake.rstrip('/')}/{name}"


def load_log_path(lake: str) -> str:
    return _path(lake, "load_log")


def load_log_rows(lineage: DataFrame, market_type: str, loaded_at: dt.datetime, change_no: int | None = None) -> DataFrame:
    """Lineage rows (one per batch) as the load log holds them; ``change_no`` tells the table change they describe."""
    cols = [c.split(" ", 1)[0] for c in LOAD_LOG_DDL.split(", ")]
    return lineage.withColumn("market_type", F.lit(market_type)).withColumn(
        "loaded_at", F.lit(loaded_at).cast("timestamp_ntz")).withColumn(
        "change_no", F.lit(change_no).cast("bigint")).select(*cols)


def append_load_log(lineage: DataFrame, lake: str, market_type: str, loaded_at: dt.datetime) -> None:
    """Append lineage rows to ``load_log``."""
    load_log_rows(lineage, market_type, loaded_at).write.mode("append").parquet(load_log_path(lake))


def append_expired_sources(expired: DataFrame, lake: str, loaded_at: dt.datetime) -> None:
    """Log the ``lost_paths`` of expired commits, so that their files still count as committed."""
    known = {"source_paths": F.to_json("lost_paths"), "write_mode": F.lit("expired"), "file_count": F.size("lost_paths"),
             "market_type": F.regexp_extract("table_name", r"^[^.]*", 0), "loaded_at": F.lit(loaded_at)}
    columns = [known.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name) for field in struct_of(LOAD_LOG_DDL)]
    expired.where(F.size("lost_paths") > 0).select(*columns).write.mode("append").parquet(load_log_path(lake))


def read_load_log(spark: SparkSession, lake: str) -> DataFrame:
    return read_or_empty(spark, load_log_path(lake), LOAD_LOG_DDL)


def write_rejects(rejects: DataFrame, lake: str, job: str) -> None:
    """Replace one job's rejects; other jobs' rejects stay. Reruns do not double them."""
    cols = [c.split(" ", 1)[0] for c in REJECT_DDL.split(", ") if not c.startswith("job ")]
    # The job's partition is written whole, so that a run without rejects clears earlier ones.
    rejects.select(*cols).write.mode("overwrite").parquet(_path(lake, f"rejects/job={job}"))


def read_rejects(spark: SparkSession, lake: str, job: str) -> DataFrame:
    """The rejects one job wrote, with ``job`` first as in the table."""
    cols = [c.split(" ", 1)[0] for c in REJECT_DDL.split(", ")]
    rejects = read_or_empty(spark, _path(lake, "rejects"), REJECT_DDL)
    return rejects.where(F.col("job") == job).select(*cols)


def append_transitions(transitions: DataFrame, lake: str) -> None:
    """Append state transitions, numbered on from the last one of their key; the current state is their fold."""
    earlier = read_transitions(transitions.sparkSession, lake).groupBy("market_type", "nse_symbol").agg(
        F.max("seq").alias("last_seq"))
    numbered = transitions.join(earlier, ["market_type", "nse_symbol"], "left").withColumn(
        "seq", F.col("seq") + F.coalesce("last_seq", F.lit(0)))
    numbered.select(*transitions.columns, F.lit(time.time_ns()).alias("saved_seq")).write.mode("append").partitionBy(
        "saved_seq").parquet(_path(lake, "state_transitions"))


def read_transitions(spark: SparkSession, lake: str) -> DataFrame:
    """The transitions that still decide a state: those of the last summary, and all saved after it."""
    summary, upto = _summary(spark, lake)
    newer = read_or_empty(spark, _path(lake, "state_transitions"), TRANSITION_DDL + ", saved_seq BIGINT")
    return summary.unionByName(newer.where(F.col("saved_seq") > upto).drop("saved_seq"))


def _summary(spark: SparkSession, lake: str) -> tuple[DataFrame, int]:
    saved = read_or_empty(spark, _path(lake, "state_summaries"), TRANSITION_DDL + ", upto BIGINT")
    upto = saved.agg(F.max("upto")).first()[0] or 0
    return saved.where(F.col("upto") == upto).drop("upto"), upto


def summarize_transitions(spark: SparkSession, lake: str, after_runs: int = SUMMARY_RUNS) -> None:
    """Save which transitions still decide a state, once ``after_runs`` saves have come since the last summary.

    Of every key that is the last transition of each kind, so later runs read a few rows a key and not the whole log.
    """
    _, upto = _summary(spark, lake)
    log = read_or_empty(spark, _path(lake, "state_transitions"), TRANSITION_DDL + ", saved_seq BIGINT")
    newer = [row[0] for row in log.where(F.col("saved_seq") > upto).select("saved_seq").distinct().collect()]
    if len(newer) < after_runs:
        return
    rows = read_transitions(spark, lake)
    last = rows.groupBy("market_type", "nse_symbol", "kind").agg(F.max_by(F.struct(*rows.columns), "seq").alias("last"))
    last.select("last.*", F.lit(max(newer)).alias("upto")).write.mode("append").partitionBy("upto").parquet(
        _path(lake, "state_summaries"))


def write_states(states: DataFrame, lake: str) -> None:
    """Replace the stored table of sync states."""
    states.select(*STATE_COLUMNS).write.mode("overwrite").parquet(_path(lake, "tables/states"))


def read_states(spark: SparkSession, lake: str) -> DataFrame:
    return read_or_empty(spark, _path(lake, "tables/states"), STATE_DDL)


def save_manifests(manifests: DataFrame, lake: str) -> None:
    """Record a new version of each listed symbol's manifest.

    Manifests are appended, never overwritten in place: a job that read the
    previous versions lazily can still read them after this save, and a stop
    mid-write leaves the older versions readable. The latest save wins.
    """
    cols = [c.split(" ", 1)[0] for c in MANIFEST_DDL.split(", ")]
    (
        manifests.select(*cols).withColumn("saved_seq", F.lit(time.time_ns()).cast("bigint"))
        .write.mode("append").parquet(_path(lake, "manifests"))
    )


def read_manifests(spark: SparkSession, lake: str) -> DataFrame:
    """The latest saved manifest of each symbol."""
    saved = read_or_empty(spark, _path(lake, "manifests"), MANIFEST_DDL + ", saved_seq BIGINT")
    latest = saved.groupBy("nse_symbol").agg(F.max("saved_seq").alias("saved_seq"))
    return saved.join(latest, ["nse_symbol", "saved_seq"], "left_semi").drop("saved_seq")


def read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The table at ``path``; an empty one before its first write."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except Exception as err:  # a table not written yet reads as empty
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], struct_of(ddl))
        raise
