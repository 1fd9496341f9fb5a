"""Finding benchmark items inside training documents by MinHash containment search.

An item is short and a document may be very long, so whole signatures would hardly ever agree. Items are therefore
filed by size, and for each size class documents are read in overlapping windows of a few times that size. A window
and an item become a candidate as soon as one of their minimum hashes agrees, which needs a shared word sequence;
what counts in the end is the exact share of the item's word sequences that stand in the whole document.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
LEAST_SHARE = 0.8
HASHES = 64
SMALLEST_CLASS = 8
BLOCK_ITEMS = 20_000
BLOCK_CHARS = 16_000_000
FILTER_BITS = 22
WORD = re.compile(r"\w+")
_SEEDS = np.random.default_rng(42)
_FACTORS = _SEEDS.integers(1, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS = _SEEDS.integers(1, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def shingles(words: list[str]) -> set[str]:
    """Sequences of five words; all words as one, if there are fewer; none without words."""
    if not words:
        return set()
    return set(map(" ".join, zip(*(words[k:] for k in range(SHINGLE_WORDS))))) or {" ".join(words)}


def shingle_hashes(words: list[str]) -> np.ndarray:
    """One hash for each shingle, in order."""
    own = np.array(list(map(xxhash.xxh64_intdigest, words)), np.uint64)
    n = max(1, len(own) - SHINGLE_WORDS + 1) if len(own) else 0
    mixed = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE_WORDS, len(own))):
        mixed += own[k:k + n] * _POWERS[k]
    return mixed ^ (mixed >> np.uint64(29))


def minima(hashes: np.ndarray) -> np.ndarray:
    """Least value of each hash function in every run of ``SMALLEST_CLASS`` shingles: (runs, HASHES)."""
    parts = []
    for start in range(0, len(hashes), 2048):
        block = (hashes[start:start + 2048, None] * _FACTORS) >> np.uint64(20)
        parts.append(np.minimum.reduceat(block, np.arange(0, len(block), SMALLEST_CLASS)))
    return np.concatenate(parts) if parts else np.empty((0, HASHES), np.uint64)


def joined(runs: np.ndarray) -> np.ndarray:
    """Minima of each two neighbouring runs, taken two by two."""
    return np.minimum.reduceat(runs, np.arange(0, len(runs), 2))


def windows(runs: np.ndarray) -> np.ndarray:
    """Minima of every two neighbouring runs, so that a passage of one run's length lies within a window."""
    return np.minimum(runs[:-1], runs[1:]) if len(runs) > 1 else runs


class Index:
    """Minimum hashes of a block of items by size class."""

    def __init__(self, items: tuple[tuple[int, str], ...]):
        self.items = [(item_id, shingles(words_of(text))) for item_id, text in items]
        by_class: dict[int, list[int]] = {}
        for k, (_, own) in enumerate(self.items):
            if own:
                size = SMALLEST_CLASS
                while size < len(own):
                    size *= 2
                by_class.setdefault(size, []).append(k)
        self.classes = {size: self._filed(items, members) for size, members in sorted(by_class.items())}

    @staticmethod
    def _filed(items, members):
        rows = np.stack([minima(shingle_hashes(words_of(items[k][1]))).min(0) for k in members])
        keys = _keyed(rows).ravel()
        owner = np.repeat(members, HASHES)
        order = np.argsort(keys, kind="stable")
        seen = np.zeros(1 << FILTER_BITS, bool)
        seen[keys & np.uint64((1 << FILTER_BITS) - 1)] = True
        return keys[order], owner[order], seen

    def candidates(self, hashes: np.ndarray) -> set[int]:
        found: set[int] = set()
        runs, size = minima(hashes), SMALLEST_CLASS
        for wanted, (keys, owner, seen) in self.classes.items():
            while size < wanted:
                runs, size = joined(runs), size * 2
            own = _keyed(windows(runs))
            own = np.unique(own[seen[own & np.uint64((1 << FILTER_BITS) - 1)]])
            for start, end in zip(np.searchsorted(keys, own), np.searchsorted(keys, own, "right")):
                found.update(owner[start:end].tolist())
        return found

    def found_in(self, text: str | None, least_share: float) -> list[tuple[int, float]]:
        """(item id, share of its shingles in the text) of every item with at least ``least_share``."""
        words = words_of(text)
        if not words:
            return []
        candidates = self.candidates(shingle_hashes(words))
        own = shingles(words) if candidates else set()
        shares = ((self.items[k][0], len(self.items[k][1] & own) / len(self.items[k][1])) for k in sorted(candidates))
        return [(item_id, share) for item_id, share in shares if share >= least_share]


def _keyed(rows: np.ndarray) -> np.ndarray:
    """Minimum hashes told apart by the function that made them."""
    return rows * np.uint64(HASHES) + np.arange(HASHES, dtype=np.uint64)


@lru_cache(maxsize=1)
def _index(items: tuple[tuple[int, str], ...]) -> Index:
    return Index(items)


def item_blocks(items: DataFrame):
    """The distinct items in blocks of bounded size, one after the other. Null texts hold nothing to find."""
    own = items.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    n, chars = own.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(-(-n // BLOCK_ITEMS), -(-chars // BLOCK_CHARS))
    for k in range(blocks):
        block = own.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        yield tuple(sorted(((r["item_id"], r["text"]) for r in block.collect()), key=lambda r: (r[0] is None, *r)))


def found_items(text: Column, items: tuple[tuple[int, str], ...], spark, least_share: float = LEAST_SHARE) -> Column:
    """Array of ``(item_id, share)``: the items of a block that a text contains."""
    sent = spark.sparkContext.broadcast(items)

    @F.pandas_udf("array<struct<item_id: long, share: double>>")
    def of(texts: pd.Series) -> pd.Series:
        index = _index(sent.value)
        return pd.Series([[{"item_id": i, "share": s} for i, s in index.found_in(t, least_share)] for t in texts])

    return of(text)


def contained_items(docs: DataFrame, items: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``doc_id, item_id, share`` for every document that holds ``least_share`` of an item's word sequences or more.

    Case and punctuation don't count. An item or document of fewer than five words is one sequence. Repeated
    documents each give their rows; empty tables give none.
    """
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for items_block in item_blocks(items):
        part = own.select("doc_id", F.explode(found_items(F.col("text"), items_block, docs.sparkSession, least_share)).alias("hit"))
        found = part if found is None else found.unionByName(part)
    if found is None:
        return own.select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("share")).where("false")
    return found.select("doc_id", "hit.item_id", "hit.share")


def without_items(docs: DataFrame, items: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """The rows of ``docs`` that contain no item, with all their columns."""
    for block in item_blocks(items):
        docs = docs.where(F.size(found_items(F.col("text"), block, docs.sparkSession, least_share)) == 0)
    return docs
