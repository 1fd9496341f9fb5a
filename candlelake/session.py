"""Session settings the jobs rely on, and where they keep their tables."""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings for a session built by this package. Adaptive execution re-plans
# joins at runtime (broadcasting only sides measured to be small) and splits
# skewed shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
}

MOST_SENT_ROWS = 200_000  # a few MB of ids
LAKE_DIR_CONF = "spark.candlelake.lakeDir"


def build_session(master: str | None = None, app_name: str = "candlelake", conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the package defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_runtime(spark)
    return spark


def ensure_runtime(spark: SparkSession) -> None:
    """Set the runtime SQL settings that the parsing rules depend on.

    Wall-clock timestamps are formatted through the session zone, so it must be
    UTC for a value never to shift; provider JSON may repeat a key, and the
    last occurrence must win as it does for the provider's own clients.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def lake_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder holding the tables the jobs write for the data in ``data_dir``.

    ``spark.candlelake.lakeDir`` names it when set; otherwise it lies under the
    session's warehouse folder, one sub-folder per input folder, so jobs over
    different inputs never share tables.
    """
    base = spark.conf.get(LAKE_DIR_CONF, None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/candlelake"
    clean = str(data_dir).rstrip("/")
    tail = re.sub(r"[^A-Za-z0-9_.-]", "_", clean.rsplit("/", 1)[-1]) or "data"
    digest = hashlib.sha1(clean.encode()).hexdigest()[:8]
    return f"{base.rstrip('/')}/{tail}-{digest}"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    return spark.conf.get("spark.checkpoint.dir", None)


def work_dir(spark: SparkSession, lake: str) -> str:
    """A new folder for an intermediate table one job writes to cut its lineage.

    Under the cluster's shared ``spark.checkpoint.dir`` when it is set, else
    under the job's own lake folder. Every call names another folder, so what
    one run returns can still be read after the next run in the same lake.
    """
    run = uuid.uuid4().hex[:12]
    shared = checkpoint_dir(spark)
    if shared:
        digest = hashlib.sha1(lake.rstrip("/").encode()).hexdigest()[:12]
        return f"{shared.rstrip('/')}/candlelake-work/{digest}/{run}"
    return f"{lake.rstrip('/')}/_work/{run}"


def materialize(frame, path: str):
    """Write ``frame`` once to ``path`` and return a frame reading it back.

    Later actions read the written files instead of recomputing the plan, so
    expensive steps (JSON parsing, normalizing) run once per job, and a lost
    executor recomputes only from the files, not from the raw input.
    """
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def small_side(frame: DataFrame) -> DataFrame:
    """A join's narrow side, such as a list of ids, so that the wide side isn't sorted.

    Every task gets the whole list if it is short, and then the wide side isn't shuffled either.
    """
    if frame.limit(MOST_SENT_ROWS + 1).count() <= MOST_SENT_ROWS:
        return F.broadcast(frame)
    return frame.hint("shuffle_hash")


def folder_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def discard(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table. Only for folders that the running job has made itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
