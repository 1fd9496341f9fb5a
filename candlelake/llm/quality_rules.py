"""Judging documents by simple counts, then by how much likelier their characters are in trusted text than in all text.

Sequences of four characters are hashed into 2^18 buckets and counted over all documents and over the trusted ones. A
document's score is the mean logarithm of the ratio of both shares over its sequences, so long and short texts compare.
It is kept if it scores no worse than nearly all trusted documents do. Half of these, chosen by id, aren't counted as
trusted text but set this limit, so that it holds for documents that the counts have never seen.

The buckets bound what goes through the driver and to every task, whatever the corpus. Texts are scored where they are
read. Only the text of trusted documents has to be found by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.llm.tables import kept

LENGTH = 4
BITS = 18
CHUNK = 1 << 20  # characters worked on at once
PRIOR = 0.1  # share of a sequence added to each bucket before dividing
WINDOW = 5
QUANTILE = 0.005  # share of trusted documents that may score below the limit
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def buckets(text: str) -> Iterator[np.ndarray]:
    """Bucket of the sequence that ends at each character; spaces come before the first."""
    codes = np.frombuffer((" " * (LENGTH - 1) + text).encode("utf-32-le", "replace"), np.uint32)
    for start in range(0, len(text), CHUNK):
        part = codes[start:start + CHUNK + LENGTH - 1].astype(np.uint64)
        found = np.zeros(len(part) - LENGTH + 1, np.uint64)
        for k in range(LENGTH):
            found = (found ^ part[k:k + len(found)]) * np.uint64(0x9E3779B97F4A7C15)
        yield (found >> np.uint64(64 - BITS)).astype(np.int64)


def bucket_counts(texts: DataFrame) -> DataFrame:
    """``bucket, n`` over the whole column ``text``, summed up in every task before the shuffle."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for found in buckets(text or ""):
                    np.add.at(n, found, 1) if len(found) < 1000 else np.add(n, np.bincount(found, minlength=len(n)), n)
        seen = np.flatnonzero(n)
        yield pd.DataFrame({"bucket": seen, "n": n[seen]})

    return texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def log_ratios(everything: DataFrame, trusted: DataFrame) -> np.ndarray:
    """By bucket, the logarithm of its share in trusted text over its share in all text; zeros without trusted text."""
    shares = []
    for counts in (everything, trusted):
        n = np.zeros(1 << BITS)
        found = counts.toPandas()  # at most one row for each bucket
        n[found["bucket"].to_numpy(np.int64)] = found["n"]
        before = shares[0] if shares else 1 / len(n)
        shares.append((n + PRIOR * len(n) * before) / (n.sum() + PRIOR * len(n)))
    return np.log(shares[1] / shares[0]).astype(np.float32)


def repeated_words(words: list[bytes]) -> int:
    """Words in runs of five that occur more than once, the first occurrence included."""
    numbers: dict[bytes, int] = {}
    own = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    if len(numbers) == len(words) or len(words) <= WINDOW:
        return 0
    runs = own
    for k in range(1, WINDOW):  # number the runs of two words, then of three, and so on
        runs = np.unique(runs[:-1] * len(numbers) + own[k:], return_inverse=True)[1]
    again = np.bincount(runs)[runs] > 1
    inside = np.zeros(len(words), bool)
    for k in range(WINDOW):
        inside[k:k + len(again)] |= again
    return int(inside.sum())


def counts_of(text: str) -> tuple[int, ...]:
    """``COUNTS`` of a text; words are parted by ASCII white space only."""
    data = text.encode("utf-8", "replace")
    words, lines = data.split(), [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    white = sum(map(text.count, " \t\n\v\f\r"))
    return (len(words), len(text) - white, sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)),
            repeated_words(words))


def measured(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``docs`` with ``COUNTS`` and ``score`` instead of its texts; an empty text scores 0."""
    sent = docs.sparkSession.sparkContext.broadcast(ratios)
    schema = ", ".join(f"{name} long" for name in COUNTS) + ", score double"

    @F.pandas_udf(schema)
    def measure(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            text = text or ""
            total = sum(float(sent.value[found].sum(dtype=np.float64)) for found in buckets(text))
            rows.append((*counts_of(text), total / max(len(text), 1)))
        return pd.DataFrame(rows, columns=[*COUNTS, "score"])

    return docs.withColumn("found", measure("text")).select(
        *(name for name in docs.columns if name != "text"), "found.*")


def judged(docs: DataFrame, trusted_ids: DataFrame, least_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """``doc_id``, ``COUNTS``, ``base_failed``, ``score``, ``limit`` and ``kept`` for every row of ``doc_id, text``.

    A document fails at once with under ``least_words`` words or more than ``most_repeated`` percent of them in repeated
    runs; so null and empty texts do. ``trusted_ids`` names trusted documents by ``doc_id``. Without any that sets a
    limit, all others are kept. Rows of one id are judged one by one.
    """
    docs = docs.select("doc_id", "text")
    ids = kept(trusted_ids.where("doc_id is not null").select("doc_id").distinct())
    counted = F.xxhash64("doc_id") % 2 == 0
    # Merged in order at any size: a broadcast of the ids would stop being possible as the corpus grows.
    trusted = docs.join(ids.where(counted).hint("merge"), "doc_id", "left_semi")
    scores = kept(measured(docs, log_ratios(bucket_counts(docs), bucket_counts(trusted))))
    limit = scores.join(ids.where(~counted), "doc_id", "left_semi").agg(
        F.percentile_approx("score", F.lit(QUANTILE), F.lit(10_000))).first()[0]
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return scores.select("doc_id", *COUNTS, failed.alias("base_failed"), "score", F.lit(limit).cast("double").alias("limit"),
                         (~failed & F.coalesce(F.col("score") >= limit, F.lit(True))).alias("kept"))
