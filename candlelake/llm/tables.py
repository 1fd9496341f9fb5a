"""Reading input tables and keeping intermediate ones where every executor can reach them."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


BATCH_ROWS = 1_000


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in small batches: one document may be long, and each batch is held several times."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of a data folder."""
    small_batches(spark)
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir``; a local session without that setting gets a temporary one."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.gettempdir()
    return f"{root.rstrip('/')}/candlelake-{uuid.uuid4().hex}"


def kept(frame: DataFrame) -> DataFrame:
    """``frame`` written once and read back: later steps start from its files, also after a lost executor."""
    path = shared_folder(frame.sparkSession)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def document_key() -> Column:
    """Identity of a document row: its id and the hash of its text, so that a repeated id loses no text.

    Compared as one value, in which nulls equal each other and come first.
    """
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    return key.cast("struct<id: long, text_hash: long>")  # one type everywhere, so that joins reuse a shuffle
