"""Removing passages that an earlier document already holds, by aligning pairs of documents that overlap.

A passage is repeated if it has enough words and an earlier document holds the same words in a row, wherever the lines
break. Texts are hashed word by word once, in segments, and later steps read these hashes. Some runs of half a passage's
length are chosen as marks, by their own content, so that every passage holds at least one and each document with the
passage chooses the same. Marks take the place of lines: each one that other texts hold too leads to the earliest segment
with it. Both segments are aligned by patience diff, and common blocks are deleted from the later one. Only documents that
share a mark are compared, so only their texts are moved, as hashes of their words.

Marks that no common block covers are the rest: their passages were moved, repeat themselves or are owned by several
documents. There all runs of a passage's length are compared by their hash, which finds every repeated one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlelake.llm.tables import document_key, kept

LEAST_WORDS = 50
SEGMENT_WORDS = 1024
EVERYTHING = (0, 2**62)
WORD = re.compile(r"[^ \t-\r]+")
SPACES = [*range(9, 14), 32]
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
CHUNK = 1 << 16  # values worked on at once, so that they stay in the processor's cache
#: By byte: a number to add up for it, zero for white space.
BYTES = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)
BYTES[SPACES] = 0


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)])


POWERS, INVERSES = _powers(BASE, 2 * CHUNK), _powers(INVERSE, 2 * CHUNK)


def _mixed(found: np.ndarray) -> np.ndarray:
    return (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def hashed_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all words of texts that lie one after the other, and the words before each text's bound.

    A hash is a polynomial of the word's bytes, whatever stands before it.
    """
    begins = BYTES[data] > 0
    after_letter = begins[:-1].copy()
    after_letter[bounds[(bounds > 0) & (bounds < len(data))] - 1] = False
    begins[1:] &= ~after_letter
    starts = np.flatnonzero(begins)
    found = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        start = int(starts[first])
        last = max(int(np.searchsorted(starts, start + CHUNK)), first + 1)
        part = BYTES[data[start:starts[last] if last < len(starts) else len(data)]]
        powers = POWERS if len(part) <= len(POWERS) else _powers(BASE, len(part))  # one very long word or gap
        places = starts[first:last] - start
        found[first:last] = np.add.reduceat(part * powers[:len(part)], places) * INVERSES[places]
        first = last
    return (_mixed(found) >> np.uint64(32)).astype(np.uint32), np.searchsorted(starts, bounds)


def runs(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` words in a row, by the position of the first."""
    parts = [np.empty(0, np.uint64)]
    for start in range(0, len(words) - n + 1, CHUNK):
        part = words[start:start + CHUNK + n - 1].astype(np.uint64)
        sums = np.cumsum(part * POWERS[:len(part)])
        found = sums[n - 1:].copy()
        found[1:] -= sums[:-n]
        parts.append(_mixed(found * INVERSES[:len(found)]))
    return np.concatenate(parts) if len(parts) != 2 else parts[1]


def _slide(values: np.ndarray, n: int, of: Callable) -> np.ndarray:
    """``of`` (minimum or maximum) over every ``n`` values in a row."""
    found, size = values, 1
    while 2 * size <= n:
        found, size = of(found[:-size], found[size:]), 2 * size
    count = len(values) - n + 1
    return of(found[:count], found[n - size:n - size + count])


def marks(words: np.ndarray, bounds: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the marks: of the short runs within each possible passage, the one with the least hash."""
    if len(words) < least_words:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    short = -(-least_words // 2)
    window = least_words - short + 1
    found = runs(words, short)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    least = np.where(text[:len(words) - least_words + 1] == text[least_words - 1:], _slide(found, window, np.minimum), 0)
    pad = np.zeros(window - 1, np.uint64)
    best = _slide(np.r_[pad, least.astype(np.uint64), pad], window, np.maximum)
    places = np.flatnonzero((best == found) & (best > 0))
    return places, found[places]


def segments(texts: DataFrame, least_words: int, with_words: bool) -> DataFrame:
    """``doc, part, start, words, marks`` of rows of ``doc, text`` long enough for a passage.

    A segment holds the words around its marks that a passage with one of them can have, if ``with_words``; ``start`` is its
    first word's position in the text.
    """
    short = -(-least_words // 2)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["text"].cast(pa.large_binary())
            bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
            data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
            words, ends = hashed_words(data, bounds - bounds[0])
            places, hashes = marks(words, ends, least_words)
            rows: list[tuple] = []
            for k in np.flatnonzero(np.diff(ends) >= least_words):
                first, last = int(ends[k]), int(ends[k + 1])
                for part, begin in enumerate(range(first, last, SEGMENT_WORDS)):
                    a, b = np.searchsorted(places, [begin, min(begin + SEGMENT_WORDS, last)])
                    start = max(first, begin - least_words + short)
                    stop = min(last, begin + SEGMENT_WORDS + least_words)
                    held = words[start:stop].tobytes() if with_words else None
                    rows.append((k, part, start - first, held, np.unique(hashes[a:b]).view(np.int64)))
            which, *columns = zip(*rows) if rows else ([], [], [], [], [])
            keys = [batch[c].take(pa.array(which, pa.int64())) for c in ("id", "text_hash")]
            kinds = [pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
            yield pa.record_batch([*keys, *map(pa.array, columns, kinds)], ["id", "text_hash", "part", "start", "words", "marks"])

    found = texts.select("doc.*", "text").mapInArrow(
        cut, "id long, text_hash long, part int, start long, words binary, marks array<long>")
    return found.select(F.struct("id", "text_hash").alias("doc"), "part", "start", "words", "marks")


def common_blocks(later: np.ndarray, earlier: np.ndarray, least_words: int) -> list[tuple[int, int]]:
    """First and last position in the later text of blocks that both hold in the same order: patience diff.

    Both are given as their short runs. Those that are unique in both are matched; matches side by side form blocks, and of blocks long enough the longest
    chain that rises in both is taken.
    """
    short = -(-least_words // 2)

    def unique(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(found)
        values = found[order]
        new = np.r_[True, values[1:] != values[:-1], True][-len(values) - 1:]
        single = new[:-1] & new[1:]
        return values[single], order[single]

    (mine, mine_at), (other, other_at) = unique(later), unique(earlier)
    _, a, b = np.intersect1d(mine, other, assume_unique=True, return_indices=True)
    order = np.argsort(mine_at[a])
    a, b = mine_at[a][order], other_at[b][order]
    cuts = np.flatnonzero((np.diff(a) != 1) | (np.diff(b) != 1)) + 1
    firsts, lasts = np.r_[0, cuts][:len(a)], np.r_[cuts, len(a)][:len(a)] - 1
    blocks = [(int(a[f]), int(a[g]) + short, int(b[f])) for f, g in zip(firsts, lasts) if a[g] + short - a[f] >= least_words]
    tops: list[int] = []  # of each pile the lowest start in the earlier text, and its block with the one before it
    chains: list[tuple] = []
    for block in blocks:
        pile = bisect_left(tops, block[2])
        tops[pile:pile + 1] = [block[2]]
        chains[pile:pile + 1] = [(block, chains[pile - 1] if pile else None)]
    chain, link = [], chains[-1] if chains else None
    while link:
        (first, last, _), link = link
        chain.append((first, last))
    return chain[::-1]


def aligned(pairs: DataFrame, least_words: int) -> DataFrame:
    """``doc, first, last, mark`` for ``doc, start, words, other, shared``: common blocks, and the marks outside them.

    ``words`` are the later segment's, ``other`` the earlier one's; ``shared`` are marks that lead from one to the other.
    """
    short = -(-least_words // 2)
    block = "array<struct<first: long, last: long, mark: long>>"

    @F.pandas_udf(block)
    def align(starts: pd.Series, later: pd.Series, earlier: pd.Series, shared: pd.Series) -> pd.Series:
        out = []
        for start, mine, other, common in zip(starts, later, earlier, shared):
            own = runs(np.frombuffer(mine, np.uint32), short)
            blocks = common_blocks(own, runs(np.frombuffer(other, np.uint32), short), least_words)
            own = own.view(np.int64)
            places = np.flatnonzero(np.isin(own, common))
            covered = np.zeros(len(places), bool)
            for first, last in blocks:
                covered |= (places >= first) & (places + short <= last)
            out.append([{"first": start + a, "last": start + b, "mark": None} for a, b in blocks]
                       + [{"first": None, "last": None, "mark": m} for m in np.unique(own[places[~covered]])])
        return pd.Series(out, dtype=object)

    return pairs.select("doc", F.explode(align("start", "words", "other", "shared")).alias("found")).select("doc", "found.*")


def narrow(frame: DataFrame) -> DataFrame:
    """A join's side with one short row for each key: it is looked up, so that the other side needs no sorting."""
    return frame.hint("shuffle_hash")


def held_by_others(found: DataFrame, key: str) -> DataFrame:
    """``key`` with ``first``, the earliest document and segment, for values that different texts hold."""
    return found.groupBy(key).agg(
        F.min(F.struct("doc", "part")).alias("owner"), F.min("doc.text_hash").alias("least"),
        F.max("doc.text_hash").alias("most")).where("least < most").drop("least", "most")


def exact_runs(parts: DataFrame, rest: DataFrame, least_words: int) -> DataFrame:
    """``doc, first, last`` of the runs of ``least_words`` around the marks in ``rest`` that an earlier document holds."""
    short = -(-least_words // 2)

    @F.pandas_udf("first array<long>, run array<long>")
    def long_runs(starts: pd.Series, all_words: pd.Series, wanted: pd.Series) -> pd.DataFrame:
        out = []
        for start, data, own in zip(starts, all_words, wanted):
            words = np.frombuffer(data, np.uint32)
            marked = np.isin(runs(words, short).view(np.int64), own)
            near = np.flatnonzero(_slide(marked, least_words - short + 1, np.logical_or))
            out.append((start + near, runs(words, least_words).view(np.int64)[near]))
        return pd.DataFrame(out, columns=["first", "run"])

    marked = parts.select("doc", "part", F.explode("marks").alias("mark")).join(rest, "mark").groupBy("doc", "part").agg(
        F.collect_set("mark").alias("wanted"))
    found = parts.drop("marks").join(marked, ["doc", "part"]).select(
        "doc", "part", long_runs("start", "words", "wanted").alias("found"))
    found = kept(found.select("doc", "part", F.inline(F.arrays_zip("found.first", "found.run"))))
    shared = kept(held_by_others(found, "run"))
    return found.join(narrow(shared), "run").where("owner.doc < doc").select("doc", "first", (F.col("first") + least_words).alias("last"))


def repeated_words(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc, gone``: for each document that repeats earlier ones, the first and last positions of the words to delete.

    An exact copy of an earlier text has nothing to compare: it loses all words.
    """
    texts = docs.select(document_key().alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    marked = kept(segments(texts, least_words, with_words=False).drop("start", "words"))
    long_texts = marked.where("part = 0").select("doc", F.col("doc.text_hash").alias("text_hash"))
    copied = kept(long_texts.groupBy("text_hash").agg(
        F.min("doc").alias("original"), F.max("doc").alias("last")).where("original < last"))
    copies = kept(long_texts.join(narrow(copied), "text_hash").where("original < doc").select("doc"))

    found = marked.join(narrow(copies), "doc", "left_anti").select("doc", "part", F.explode("marks").alias("mark"))
    shared = kept(held_by_others(found, "mark"))
    pairs = kept(found.join(narrow(shared), "mark").where("owner.doc < doc").groupBy("doc", "part", "owner").agg(
        F.collect_set("mark").alias("shared")))
    overlapping = pairs.select("doc").unionByName(pairs.select("owner.doc")).distinct()
    parts = kept(segments(texts.join(narrow(overlapping), "doc", "left_semi"), least_words, with_words=True))
    others = parts.select(F.struct("doc", "part").alias("owner"), F.col("words").alias("other"))
    both = pairs.join(narrow(parts.drop("marks")), ["doc", "part"]).join(narrow(others), "owner")
    blocks = kept(aligned(both, least_words))
    rest = kept(blocks.where("mark is not null").select("mark").distinct())

    everything = (F.lit(at).cast("long").alias(name) for at, name in zip(EVERYTHING, ("first", "last")))
    gone = blocks.where("mark is null").select("doc", "first", "last").unionByName(
        exact_runs(parts, rest, least_words)).unionByName(copies.select("doc", *everything))
    return kept(gone.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("gone")))


def without_words(text: str, gone: list[tuple[int, int]]) -> str:
    """The text without the words from each first position to before each last one.

    Of the white space before and after a deleted passage, the one with more line breaks stays.
    """
    if min(gone) == EVERYTHING:
        return ""
    words = [word.span() for word in WORD.finditer(text)]
    merged: list[list[int]] = []
    for first, last in sorted(gone):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(last, merged[-1][1])
        else:
            merged.append([first, last])
    left = text[:words[merged[0][0] - 1][1]] if merged[0][0] else ""
    for (first, last), (end, _) in zip(merged, [*merged[1:], (len(words), 0)]):
        if last < len(words):
            before = text[words[first - 1][1]:words[first][0]] if first else ""
            after = text[words[last - 1][1]:words[last][0]] if first else ""
            stop = words[end - 1][1] if end < len(words) else len(text)
            left += max(before, after, key=lambda space: space.count("\n")) + text[words[last][0]:stop]
    return left


def without_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with passages of ``least_words`` or more deleted from all but the earliest document that holds them.

    No piece that is left of a document has so many words in a row that an earlier document holds, and only words of such
    passages are deleted. Earlier means a smaller id, then a smaller text hash; rows without an id come first. White space
    and line breaks don't count. All rows and columns stay; ``n_chars``, where there is one, follows the text. A document
    that only repeats others becomes empty. Repeated rows are one document and don't delete each other's passages.
    """
    @F.pandas_udf("string")
    def remove(texts: pd.Series, gone: pd.Series) -> pd.Series:
        return pd.Series([without_words(text, [(r["first"], r["last"]) for r in own]) for text, own in zip(texts, gone)],
                         dtype=object)

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), document_key().alias("doc"))
    gone = narrow(repeated_words(docs, least_words))
    changed = rows.join(gone, "doc").select("row", remove("row.text", "gone").alias("left"))
    new = {"text": F.col("left")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("left").cast(docs.schema["n_chars"].dataType)
    return rows.join(gone, "doc", "left_anti").select("row.*").unionAll(
        changed.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns)))
