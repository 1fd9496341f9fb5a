"""The text-preparation jobs over a data folder, each with its production settings."""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm import decontamination, line_dedup, packing, page_text, personal_data, quality, quality_rules, simhash, toxicity, url_filter, vector_search
from candlelake.llm.tables import table


def tokenizer(folder: str | None = None, name: str = "byte_bpe_50k") -> dict:
    """A tokenizer's ranks and marks from ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    with open(f"{path}.tiktoken", encoding="ascii") as ranks, open(f"{path}.json", encoding="utf-8") as whole:
        added = json.load(whole)["added_tokens"]
        return {"ranks": ranks.read(), "marks": tuple((token["content"], token["id"]) for token in added)}


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their place in training sequences of 2048 tokens."""
    pieces = packing.tokenize(table(spark, data_dir, "documents"), **tokenizer(), with_ids=False)
    return packing.pack(pieces)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def is_held_out() -> Column:
    """Whether a document's id puts it in the fifth of all documents kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_lexicon(docs: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """The lexicon learned from labelled documents outside the held-out fifth."""
    return toxicity.learn(docs, labels.where(~is_held_out()).select("doc_id", "toxic"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    lexicon = toxicity_lexicon(docs, table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), toxicity.score(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the share of the item found in it."""
    return decontamination.contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the long passages that an earlier document holds."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", F.length("text").alias("chars_before"))
    return line_dedup.without_repeated_passages(docs)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    own = table(spark, data_dir, "embeddings").select("vec_id", "embedding").where(
        vector_search.usable(F.col("embedding")))
    own = own.select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    return vector_search.highest_products(own, F.col("vec_id") % 50 == 0)


URL_RULES = [
    url_filter.Rule("com", "/", block=False),
    url_filter.Rule("example.com", "/en/", block=True),
    url_filter.Rule("www.example.com", "/en/", block=False),
    url_filter.Rule("net", "/es/", block=True),
    url_filter.Rule("net", "/fr/", block=True),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block every page's URL."""
    return url_filter.verdicts(table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's perplexity under a model of the documents labelled good, and whether it passes."""
    good = table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return quality.judged(table(spark, data_dir, "documents"), good)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, its likeness to the documents labelled good, and whether to keep it."""
    good = table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return quality_rules.judged(table(spark, data_dir, "documents"), good)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text and its length."""
    found = page_text.main_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data and credentials."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return personal_data.find(docs, personal_data.learn(docs))
