"""Spelling variants: words that differ from a far more frequent word by one letter.

Every word's beginnings are nodes of a trie, its endings nodes of a trie of reversed words. With the nodes numbered, a
word without one letter is a pair of numbers: the node before the letter and the node after it. Two words that share such
a pair differ in that letter alone; a word whose own beginning and ending make the pair lacks the letter that another has.
So a join on pairs of whole numbers finds all neighbours, and only them, without comparing texts.

As many words share a pair as there are letters in the alphabet, so a pair's words are few however common they are. They
are ordered once to give each of them its count of neighbours and the best one, instead of listing all links.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake.llm.tables import kept

RUN = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: About so many words start a new range of the vocabulary, whatever its size. These words go to every task.
RANGES = 4096
SHIFT = 40  # ranges number their nodes and words apart, each from its own multiple of 2^40


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: one row for each run of Latin letters in ``text``, with A-Z in lower case. Null texts have none."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("word")).withColumn(
        "word", F.translate("word", CAPITALS, CAPITALS.lower()))


def vocabulary(words: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n`` of the words that are long and frequent enough."""
    return words.where(F.length("word") >= least_letters).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def next_path(word: str, before: str, path: list[int], end: str, end_path: list[int], first: int) -> list[int]:
    """Nodes of all beginnings of ``word``, by their length; new ones are numbered from ``first``.

    ``before`` is the word before it in order, with its path. ``end`` starts the next range: what this range's words have in
    common with any later one is a beginning of it.
    """
    path = path[:len(commonprefix((before, word))) + 1]
    path = path + end_path[len(path):len(commonprefix((end, word))) + 1]
    return path + list(range(first, first + len(word) + 1 - len(path)))


def with_nodes(words: DataFrame, key: Column, starts: list[str], name: str) -> DataFrame:
    """``words`` with ``name``, the trie nodes of every beginning of ``key``, and ``place``, a number that rises with ``key``."""
    starts, paths, first = ["", *sorted(set(starts) - {""})], [[0]], 1
    for before, start in zip(starts, starts[1:]):
        paths.append(next_path(start, before, paths[-1], "", [0], first))
        first = paths[-1][-1] + 1
    starts, paths = [*starts, ""], [*paths, [0]]
    sent = words.sparkSession.sparkContext.broadcast((starts, paths))

    @F.pandas_udf("long")
    def range_of(keys: pd.Series) -> pd.Series:
        own = sent.value[0]
        return pd.Series([bisect_right(own, key, hi=len(own) - 1) - 1 for key in keys], dtype="int64")

    columns = words.columns
    ranged = words.withColumn("key", key).withColumn("range_no", range_of("key"))
    ranged = ranged.repartition("range_no").sortWithinPartitions("range_no", "key")
    schema = words.withColumn(name, F.array(F.lit(0).cast("long"))).withColumn("place", F.lit(0).cast("long")).schema

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_starts, own_paths = sent.value
        current = None
        for batch in batches:
            found, places = [], []
            for key, range_no in zip(batch["key"].to_pylist(), batch["range_no"].to_pylist()):
                if range_no != current:
                    current, k = range_no, (range_no + 1) << SHIFT
                    before, path, first = own_starts[range_no], own_paths[range_no], k
                    end, end_path = own_starts[range_no + 1], own_paths[range_no + 1]
                path = next_path(key, before, path, end, end_path, first)
                before, first, k = key, max(first, path[-1] + 1), k + 1
                found.append(path)
                places.append(k)
            own = [*(batch[c] for c in columns), pa.array(found, pa.list_(pa.int64())), pa.array(places, pa.int64())]
            yield pa.record_batch(own, [*columns, name, "place"])

    return ranged.mapInArrow(number, schema)


def numbered(words: DataFrame) -> DataFrame:
    """``word, n, id, prefixes, suffixes`` of distinct words: ids in alphabetical order, and the nodes of both tries by depth."""
    every = max(1, words.count() // RANGES)
    starts = [row[0] for row in words.where(F.xxhash64("word") % every == 0).select("word").collect()]
    ahead = with_nodes(words, F.col("word"), starts, "prefixes").withColumnRenamed("place", "id")
    return with_nodes(ahead, F.reverse("word"), [start[::-1] for start in starts], "suffixes").drop("place")


def pairs(words: DataFrame) -> DataFrame:
    """``prefix, suffix, id, n, whole, lacks``: every word parted at each place, with and without the letter there.

    ``whole`` rows leave nothing out. ``lacks`` marks the first of equal letters in a row: leaving out another of them gives
    the same word, which has to be met only once.
    """
    letters, size = F.split("word", ""), F.length("word")

    def parted(at: Column) -> Column:
        return F.struct(F.get("prefixes", at).alias("prefix"), F.get("suffixes", size - at).alias("suffix"),
                        F.lit(True).alias("whole"), F.lit(False).alias("lacks"))

    def without(at: Column) -> Column:
        again = F.coalesce(F.get("letters", at) == F.get("letters", at - 1), F.lit(False))
        return F.struct(F.get("prefixes", at).alias("prefix"), F.get("suffixes", size - at - 1).alias("suffix"),
                        F.lit(False).alias("whole"), (~again).alias("lacks"))

    places = F.sequence(F.lit(0), size)
    rows = F.concat(F.transform(places, parted), F.transform(F.slice(places, F.lit(1), size), without))
    return words.withColumn("letters", letters).select("id", "n", F.explode(rows).alias("pair")).select("pair.*", "id", "n")


def neighbours(words: DataFrame) -> DataFrame:
    """``id, n_near, best`` of every word with words one letter away; ``best`` holds the largest ``-n`` first, then the id."""
    pair = Window.partitionBy("prefix", "suffix")
    ranked = pair.orderBy("whole", "rank")
    rank = F.struct((-F.col("n")).alias("minus_n"), F.col("id"))
    found = pairs(words).select("prefix", "suffix", "id", "whole", "lacks", rank.alias("rank"))
    found = found.select(
        "id", "whole", "lacks",
        F.row_number().over(ranked).alias("row"),
        F.when(~F.lead("whole").over(ranked), F.lead("rank").over(ranked)).alias("next"),
        F.min(F.when(~F.col("whole"), F.col("rank"))).over(pair).alias("replaced"),
        F.count(F.when(~F.col("whole"), 1)).over(pair).alias("n_replaced"),
        F.min(F.when(F.col("lacks"), F.col("rank"))).over(pair).alias("longer"),
        F.count(F.when(F.col("lacks"), 1)).over(pair).alias("n_longer"),
        F.min(F.when(F.col("whole"), F.col("rank"))).over(pair).alias("shorter"))
    shorter = F.when(F.col("lacks"), F.col("shorter"))
    near = F.when(F.col("whole"), F.col("n_longer")).otherwise(F.col("n_replaced") - 1 + shorter.isNotNull().cast("int"))
    others = F.when(F.col("row") == 1, F.col("next")).otherwise(F.col("replaced"))
    best = F.when(F.col("whole"), F.col("longer")).otherwise(F.least(others, shorter))
    return found.select("id", near.alias("near"), best.alias("best")).where("near > 0").groupBy("id").agg(
        F.sum("near").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``id, root`` for rows of ``id, form``: where the way from form to form ends. Each round doubles the steps taken."""
    found = kept(forms.select("id", F.col("form").alias("root")))
    while True:
        ahead = found.select(F.col("id").alias("root"), F.col("root").alias("ahead"))
        found = kept(found.join(ahead, "root", "left").select(
            "id", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved")))
        if found.where("moved").isEmpty():
            return found.drop("moved")


def variants(words: DataFrame, least_letters: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """Every word of ``vocabulary`` with its spelling: ``word, form, root, n, n_near, form_n``.

    ``words`` has one row for each occurrence of a ``word``; nulls don't count. ``n_near`` counts the words that differ by one inserted,
    deleted or replaced letter. ``form`` is the most frequent of them, the alphabetically first among equals, if it is at
    least ``times`` as frequent as the word; else it is null. ``root`` is where following forms ends, the word itself if it
    has none. An empty table gives an empty result.
    """
    if times < 2:
        raise ValueError("forms have to be more frequent than their variants, or following them may not end")
    own = kept(numbered(kept(vocabulary(words, least_letters, least_count))))
    best = neighbours(own).select("id", "n_near", F.col("best.id").alias("form"), (-F.col("best.minus_n")).alias("form_n"))
    near = kept(own.select("id", "word", "n").join(best, "id", "left").withColumn("is_form", F.col("form_n") >= times * F.col("n")))
    forms = near.where("is_form").select("id", "form")
    names = own.select(F.col("id").alias("named"), F.col("word").alias("name"))
    ends = kept(forms.join(last_forms(forms), "id"))
    spelled = ends.join(names, F.col("form") == F.col("named")).select("id", "root", F.col("name").alias("form"))
    spelled = spelled.join(names, F.col("root") == F.col("named")).select("id", "form", F.col("name").alias("root"))
    return near.drop("form").join(spelled, "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("is_form"), F.col("form_n")).alias("form_n"))
