"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Texts with many common word sequences have 64-bit fingerprints that differ in few bits. Of two fingerprints that
differ in at most three, one half differs in at most one. So each fingerprint is filed under both halves and all
values one bit away from them; fingerprints that meet under a value are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.llm.components import components
from candlelake.llm.tables import document_key, kept

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
SHORT_RUN = 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint: a bit is set if it is set in over half the shingles' hashes; 0 without words."""
    words = (text or "").encode().lower().split()  # on bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if len(words) >= shingle_words else [
        b" ".join(words)]
    hashes = np.array(list(map(xxhash.xxh64_intdigest, shingles, repeat(SEED))), "<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        block = hashes[start:start + 4096]
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, doc, fp`` of every row; ``doc`` is the row's identity. A null text counts as empty."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col("doc_id").cast("long"), document_key().alias("doc"), of("text").alias("fp"))


def _links_of_run(fps: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever fingerprints of one run are connected: fewer than there are fingerprints."""
    rest, found, waiting = np.unique(fps), [], []
    while len(rest):
        if not waiting:
            waiting, rest = [rest[0]], rest[1:]
            continue
        one = waiting.pop()
        near = np.bitwise_count(rest ^ one) <= most_bits
        hits = rest[near]
        found += [(one, other) for other in hits]
        waiting += list(hits)
        rest = rest[~near]
    return found


def _links_of_block(keys: np.ndarray, fps: np.ndarray, most_bits: int) -> np.ndarray:
    """Links within the runs of equal keys of a sorted block, as rows of two fingerprints."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    lengths = np.diff(np.r_[starts, len(keys)])
    found = []
    for start, length in zip(starts[lengths > SHORT_RUN], lengths[lengths > SHORT_RUN]):
        found += _links_of_run(fps[start:start + length], most_bits)
    short = np.repeat((lengths > 1) & (lengths <= SHORT_RUN), lengths)
    keys, fps = keys[short], fps[short]
    pairs = [np.array(found, np.uint64).reshape(-1, 2)]
    for step in range(1, min(SHORT_RUN, len(keys))):
        one, two = fps[:-step], fps[step:]
        near = (keys[:-step] == keys[step:]) & (one != two) & (np.bitwise_count(one ^ two) <= most_bits)
        pairs.append(np.stack([one[near], two[near]], axis=1))
    return np.unique(np.concatenate(pairs), axis=0)


def links(fps: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``(a, b)``: enough links between distinct fingerprints ``fp`` at most ``most_bits`` apart to connect them.

    Every pair within reach meets under a common value, and there each is linked to the other directly or through
    others met there; a large group of near copies gives links in proportion to its size, not to its square.
    """
    radius = most_bits // 2
    if radius != 1:
        raise ValueError("two halves with one changed bit find distances of 2 and 3 bits")
    masks = F.array(*[F.lit(m).cast("long") for m in (0, *(1 << k for k in range(32)))])
    low, high = F.col("fp").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fp", 32)
    filed = fps.select("fp", F.explode(masks).alias("mask"), low.alias("low"), high.alias("high")).select(
        "fp", F.explode(F.array(F.col("low").bitwiseXOR(F.col("mask")),
                                F.col("high").bitwiseXOR(F.col("mask")) + F.lit(1 << 32))).alias("key"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_keys, last_fps = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in _with_end(batches):
            if batch is not None:
                last_keys = np.concatenate([last_keys, batch.column(0).to_numpy()])
                last_fps = np.concatenate([last_fps, batch.column(1).to_numpy().view(np.uint64)])
                if last_keys[0] == last_keys[-1]:
                    continue
                end = int(np.searchsorted(last_keys, last_keys[-1]))  # the last run may go on in the next batch
            else:
                end = len(last_keys)
            if end:
                pairs = _links_of_block(last_keys[:end], last_fps[:end], most_bits).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
            last_keys, last_fps = last_keys[end:], last_fps[end:]

    return filed.select("key", "fp").repartition("key").sortWithinPartitions("key").mapInArrow(meet, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id, doc, fp, root, component_id`` of every row: its fingerprint, its group's and the group's smallest id.

    Groups are the connected components of "at most ``most_bits`` bits apart". A row without an id belongs to a
    group, which is named by null if none of its rows has an id. An empty table gives an empty result.
    """
    rows = kept(fingerprints(docs, shingle_words))
    distinct = kept(rows.groupBy("fp").agg(F.min("doc_id").alias("least_id")))
    roots = distinct.join(components(links(distinct, most_bits)).withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "least_id", F.coalesce("root", "fp").alias("root"))
    roots = kept(roots)
    named = roots.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return rows.join(roots.join(named, "root").select("fp", "root", "component_id"), "fp")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of every group the row first by id, then by text hash, stays.

    All columns are kept as they are. Exact repeats of a row, same id and text, count as one document.
    """
    first = near_duplicates(docs, shingle_words, most_bits).groupBy("root").agg(F.min("doc").alias("first_doc"))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), document_key().alias("doc"))
    return keyed.join(first, F.col("doc") == F.col("first_doc"), "left_semi").dropDuplicates(["doc"]).select("row.*")
