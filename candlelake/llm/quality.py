"""Text quality from the perplexity of a character model with interpolated modified Kneser-Ney smoothing.

Every character stands for itself, whatever its script. All trusted documents are counted in Spark; the counts of
sequences, their contexts and their endings are joined into probabilities, order by order. The model stays in tables that
grow with the text. To score documents, the different sequences in each part of the input are joined with it, and the
answers go to the tasks that hold that part's texts. A document passes if its perplexity stays within a quantile of the
trusted documents' in its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.tables import kept
from candlelake.session import small_side

ORDER = 4
START = "\n" * (ORDER - 1)  # what stands before every text
CHARACTERS = 0x110000
QUANTILE = 0.995
CHUNK = 1 << 21  # characters worked on at once
MOST_PACKED = 55_000  # so many different characters still fit into one number four at a time
PARTS = 200  # of input that doesn't come from files


def sequences(text: str) -> Iterator[tuple[list[str], np.ndarray]]:
    """The different sequences of ``ORDER`` characters, and which of them ends at each character; in pieces."""
    codes = np.frombuffer((START + text).encode("utf-32-le"), np.uint32)
    start, size = 0, CHUNK
    while start + ORDER <= len(codes):
        part = codes[start:start + size + ORDER - 1]
        present = np.zeros(CHARACTERS, bool)
        present[part] = True
        alphabet = np.flatnonzero(present).astype(np.uint32)
        if len(alphabet) > MOST_PACKED:
            size = MOST_PACKED - ORDER
            continue
        number = np.zeros(CHARACTERS, np.int64)
        number[alphabet] = np.arange(len(alphabet))
        symbols, n = number[part], len(part) - ORDER + 1
        packed = np.zeros(n, np.int64)
        for k in range(ORDER):
            packed = packed * len(alphabet) + symbols[k:k + n]
        places, found = pd.factorize(packed)
        letters = np.empty((len(found), ORDER), np.uint32)
        for k in reversed(range(ORDER)):
            found, last = np.divmod(found, len(alphabet))
            letters[:, k] = alphabet[last]
        joined = letters.tobytes().decode("utf-32-le")
        yield [joined[i:i + ORDER] for i in range(0, len(joined), ORDER)], places
        start += n


def together(texts: list[str]) -> Iterator[tuple[str, np.ndarray]]:
    """Texts joined into longer ones of about ``CHUNK`` characters, each after a start, and their lengths."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= CHUNK:
            yield START.join(held), np.array([len(t) for t in held])
            held, size = [], 0
    if held:
        yield START.join(held), np.array([len(t) for t in held])


def sequence_counts(docs: DataFrame) -> DataFrame:
    """``part, gram, n`` over all texts of each ``part``, summed up in every task before the shuffle."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, rows in batch[batch["text"].str.len() > 0].groupby("part"):
                for text, lengths in together(list(rows["text"])):
                    # Sequences that end in the start of a later text belong to no text.
                    ends = np.cumsum(lengths + len(START))[:-1]
                    own = np.ones(len(text), bool)
                    for k in range(1, ORDER):
                        own[ends - k] = False
                    at = 0
                    for grams, places in sequences(text):
                        n = np.bincount(places[own[at:at + len(places)]], minlength=len(grams))
                        at += len(places)
                        yield pd.DataFrame({"part": part, "gram": grams, "n": n})[n > 0]

    counted = docs.select("part", "text").mapInPandas(count, "part long, gram string, n long")
    return counted.groupBy("part", "gram").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """What to take off counts of 1, 2 and more, from how many sequences occur one to four times."""
    n = [float(x) for x in counts.agg(*(F.count_if(F.col("n") == k) for k in range(1, 5))).first()]
    if not all(n):
        return [0.5, 1.0, 1.5]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]


def train(trusted: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """The model of all texts in ``trusted``.

    For orders 1 to ``ORDER``: ``(gram, p)`` of seen sequences and ``(context, rest)``, the share left to others.
    The highest order uses counts; a lower one uses the number of different characters seen before a sequence.
    """
    counts = sequence_counts(trusted.select(F.lit(0).cast("long").alias("part"), "text")).select("gram", "n")
    by_order = {ORDER: kept(counts)}
    for order in range(ORDER - 1, 0, -1):
        by_order[order] = kept(by_order[order + 1].groupBy(F.substring("gram", 2, order).alias("gram")).agg(
            F.count(F.lit(1)).alias("n")))
    found: list[tuple[DataFrame, DataFrame]] = []
    for order in range(1, ORDER + 1):
        own = by_order[order].withColumn("context", F.substring("gram", 1, order - 1))
        one, two, more = _discounts(own)
        off = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        contexts = kept(own.groupBy("context").agg(F.sum("n").alias("total"), F.sum(off).alias("off")).select(
            "context", "total", (F.col("off") / F.col("total")).alias("rest")))
        joined = own.join(contexts, "context").withColumn("ending", F.substring("gram", 2, order - 1))
        if found:
            joined = joined.join(found[-1][0].select(F.col("gram").alias("ending"), F.col("p").alias("lower")), "ending")
        else:
            joined = joined.withColumn("lower", F.lit(1 / CHARACTERS))
        p = (F.col("n") - off) / F.col("total") + F.col("rest") * F.col("lower")
        found.append((kept(joined.select("gram", p.alias("p"))), contexts.select("context", "rest")))
    return found


def likelihoods(asked: DataFrame, model: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """``gram, p`` for every different ``gram`` asked for: how likely its last character is after the others."""
    found = asked.select("gram").distinct().withColumn("p", F.lit(1 / CHARACTERS))
    for order, (seen, contexts) in enumerate(model, 1):
        found = found.withColumn("ending", F.substring("gram", ORDER - order + 1, order)).withColumn(
            "context", F.substring("gram", ORDER - order + 1, order - 1))
        found = found.join(seen.select(F.col("gram").alias("ending"), F.col("p").alias("known")), "ending", "left").join(
            contexts, "context", "left")
        found = found.select("gram", F.coalesce("known", F.coalesce("rest", F.lit(1.0)) * F.col("p")).alias("p"))
    return found


def input_part() -> Column:
    """Which part of the input a row comes from: a piece of a file, or else one of ``PARTS`` by its id."""
    by_id = F.when(F.input_file_name() == "", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).otherwise(0)
    return F.xxhash64(F.input_file_name(), F.input_file_block_start(), by_id)


@contextmanager
def same_pieces(spark: SparkSession) -> Iterator[None]:
    """Files are cut into the same pieces in every scan, also when executors come or go in between."""
    name = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(name, None)
    spark.conf.set(name, before or str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def perplexities(docs: DataFrame, model: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """``doc_id, lang, perplexity`` per character of whole texts; null for null and empty ones."""
    # Ids travel as text: beside rows without an id, pandas would round long numbers.
    own = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "lang", "text", input_part().alias("part"))
    with same_pieces(docs.sparkSession):
        asked = kept(sequence_counts(own).select("part", "gram"))
        scored = kept(_with_answers(own, asked, model))
    return scored.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def _with_answers(own: DataFrame, asked: DataFrame, model: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    answers = asked.join(likelihoods(asked, model), "gram").select("part", "gram", F.log("p").alias("log_p"))
    # Every part's answers come before its texts.
    rows = answers.unionByName(own, allowMissingColumns=True).repartition("part").sortWithinPartitions(
        "part", F.col("gram").isNull())

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, held, logs = None, [], None
        for batch in batches:
            for key, some in batch.groupby("part"):
                if key != part:
                    part, held, logs = key, [], None
                is_text = some["gram"].isna()
                if not is_text.all():
                    held.append(some.loc[~is_text, ["gram", "log_p"]])
                if is_text.any():
                    if logs is None:
                        logs = pd.concat(held).set_index("gram")["log_p"] if held else pd.Series(dtype="float64")
                    texts = some[is_text]
                    yield pd.DataFrame({"doc_id": texts["doc_id"], "lang": texts["lang"],
                                        "perplexity": _scored(list(texts["text"]), logs)})

    return rows.mapInPandas(score, "doc_id string, lang string, perplexity double")


def _scored(texts: list[str | None], logs: pd.Series) -> np.ndarray:
    full = [k for k, text in enumerate(texts) if text]
    found, at = np.full(len(texts), np.nan), 0
    for joined, lengths in together([texts[k] for k in full]):
        each = np.concatenate([logs.reindex(grams).to_numpy()[places] for grams, places in sequences(joined)])
        starts = np.cumsum(lengths + len(START)) - lengths - len(START)
        for start, length in zip(starts, lengths):
            found[full[at]] = np.exp(-each[start:start + length].mean())
            if np.isnan(found[full[at]]):
                raise ValueError("the documents changed while they were scored")
            at += 1
    return found


def judged(docs: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """``doc_id, lang, perplexity, threshold, passes`` for every row of ``doc_id, text, lang``.

    ``trusted_ids`` names the documents to learn from by ``doc_id``. A language without trusted documents, null
    included, takes the threshold of all. Empty texts don't pass. Without any trusted text the rest does.
    """
    trusted_ids = kept(trusted_ids.where("doc_id is not null").select("doc_id").distinct())
    own = docs.select("doc_id", "text", "lang")
    model = train(own.join(small_side(trusted_ids), "doc_id", "left_semi"))
    scores = perplexities(own, model)
    trusted = kept(scores.join(trusted_ids, "doc_id", "left_semi"))
    limit = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000))
    overall = trusted.agg(limit).first()[0]
    by_lang = kept(trusted.groupBy("lang").agg(limit.alias("own")))
    threshold = F.coalesce("own", F.lit(overall).cast("double"), F.lit(float("inf")))
    return scores.join(by_lang, "lang", "left").select(
        "doc_id", "lang", "perplexity", threshold.alias("threshold"),
        F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("passes"))
