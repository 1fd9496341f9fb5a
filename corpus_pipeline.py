"""From raw documents to packed training sequences, one stage after the other.

Every stage takes the session, the documents that the stage before kept, and the data folder, and returns a table;
``run`` writes each stage's table and reads it back, so a stage never starts over from the raw documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlelake.llm import decontamination, jobs, line_dedup, packing, simhash, toxicity
from candlelake.llm.tables import kept, small_batches, table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the lexicon doesn't find toxic."""
    lexicon = jobs.toxicity_lexicon(docs, table(spark, data_dir, "labels"))
    return docs.where(toxicity.score(docs["text"], lexicon) < 0.5)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the long passages that an earlier one holds."""
    small_batches(spark)
    return line_dedup.without_repeated_passages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    small_batches(spark)
    return simhash.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_items(docs, table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, in pieces with their place in training sequences."""
    small_batches(spark)
    return packing.pack(packing.tokenize(docs, **jobs.tokenizer()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = kept(stage(spark, docs, data_dir))
    return docs
