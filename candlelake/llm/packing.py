"""Packing tokenized documents into training sequences of fixed length by local search.

Documents become token ids with an end mark and are cut into pieces no longer than a sequence. Pieces are dealt
into groups of similar size; each group is packed by best fit and then improved by moves and exchanges between
underfull sequences. What is left in underfull sequences is dealt and packed again, so groups waste next to nothing.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.llm.tables import kept

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 1024
# How byte-level tokenizers of this family split a text before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_DDL = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


class TextIds:
    """Token ids of whole texts, as little-endian 32-bit bytes."""

    def __init__(self, tokenizer: tiktoken.Encoding):
        self.tokenizer = tokenizer

    def encode(self, text: str) -> bytes:
        return self.tokenizer.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


@lru_cache(maxsize=1)
def word_ids(ranks: str, marks: tuple[tuple[str, int], ...] = ()) -> TextIds:
    """A byte-level tokenizer from the text of its rank file: a token in base64 and its id on each line.

    ``marks`` are texts with an id of their own, such as the end of a text, wherever they stand.
    """
    by_token = {base64.b64decode(token): int(i) for token, i in map(str.split, ranks.splitlines())}
    return TextIds(tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=by_token, special_tokens=dict(marks)))


def cut(n_tokens: int, most: int) -> Iterator[tuple[int, int]]:
    """(start, length) of a document's pieces: all of ``most`` tokens but the first, which takes the rest."""
    start, length = 0, (n_tokens - 1) % most + 1
    while start < n_tokens:
        yield start, length
        start, length = start + length, most


def tokenize(docs: DataFrame, ranks: str, marks: tuple[tuple[str, int], ...] = (), end_id: int = 0,
             most: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Pieces of every document: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``.

    ``ranks`` and ``marks`` are those of ``word_ids``. A null text counts as empty and gives one piece that holds the end
    id. ``ids`` are unsigned little-endian 32-bit numbers.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_ids(ranks, marks).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                ids = encode(text or "") + end
                for k, (start, length) in enumerate(cut(len(ids) // 4, most)):
                    own = ids[4 * start:4 * (start + length)]
                    rows.append((doc_id, k, start, length, zlib.crc32(own), own if with_ids else None))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
            yield out.astype({"doc_id": "Int64"})

    out = docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInPandas(pieces, PIECE_DDL)
    return out if with_ids else out.drop("ids")


def best_fit(sizes: np.ndarray, most: int) -> np.ndarray:
    """Bin of each piece: the largest first, each into the fullest bin with room for it."""
    bins = np.empty(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(most + 1)]
    open_rooms, n = 0, 0  # bit r is set while a bin has r tokens of room
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        fits = open_rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, b, n = most, n, n + 1
        bins[i] = b
        by_room[room - size].append(b)
        open_rooms |= 1 << (room - size)
    return bins


def exchange(sizes: np.ndarray, bins: np.ndarray, most: int) -> np.ndarray:
    """Empty bins by local search; returns the changed ``bins``.

    The least filled bin gives a piece away, or gives it for one or two smaller pieces of a fuller bin. Every such
    step raises the sum of squared fills, so the search ends: at the least possible number of bins, or when no
    bin can give anything more.
    """
    bins = bins.copy()
    fill = np.bincount(bins, sizes).astype(np.int64)
    least = -(-int(sizes.sum()) // most)
    stuck = np.zeros(len(fill), bool)
    while (fill > 0).sum() > least:
        open_bins = np.flatnonzero((fill > 0) & (fill < most) & ~stuck)
        if len(open_bins) < 2:
            break
        source = open_bins[np.argmin(fill[open_bins])]
        if _give(sizes, bins, fill, source, most):
            stuck[:] = False  # the new room may help another
        else:
            stuck[source] = True
    return bins


def _give(sizes: np.ndarray, bins: np.ndarray, fill: np.ndarray, source: int, most: int) -> bool:
    """One move or exchange that shifts tokens from ``source`` to a bin at least as full."""
    room = np.where((fill >= fill[source]) & (fill < most), most - fill, 0)
    room[source] = 0
    own = np.flatnonzero(bins == source)
    own = own[np.argsort(-sizes[own])]
    others = np.flatnonzero(room[bins] > 0)
    gaps, held = room[bins[others]], sizes[others]
    gain = sizes[own][:, None] - held  # a row for each piece of the source
    gain = np.where((gain > 0) & (gain <= gaps), gain, 0)
    helps = np.flatnonzero((sizes[own] <= room.max()) | gain.any(axis=1))
    if len(helps):
        i = own[helps[0]]
        fits = np.flatnonzero(room >= sizes[i])
        if len(fits):
            _shift(bins, fill, sizes, i, fits[np.argmin(room[fits])], [])
        else:
            j = others[np.argmax(gain[helps[0]])]
            _shift(bins, fill, sizes, i, bins[j], [j])
        return True
    order = np.argsort(bins[others], kind="stable")
    near, its_bin = others[order], bins[others][order]
    for step in range(1, int(np.bincount(its_bin).max(initial=1))):  # pairs of pieces within one bin
        at = np.flatnonzero(its_bin[:-step] == its_bin[step:])
        one, two = near[at], near[at + step]
        gain = sizes[own][:, None] - (sizes[one] + sizes[two])
        gain = np.where((gain > 0) & (gain <= room[its_bin[at]]), gain, 0)
        helps = np.flatnonzero(gain.any(axis=1))
        if len(helps):
            k = int(np.argmax(gain[helps[0]]))
            _shift(bins, fill, sizes, own[helps[0]], its_bin[at[k]], [one[k], two[k]])
            return True
    return False


def _shift(bins: np.ndarray, fill: np.ndarray, sizes: np.ndarray, i: int, to: int, back: list[int]) -> None:
    source = bins[i]
    bins[i] = to
    bins[back] = source
    moved = sizes[i] - sum(sizes[j] for j in back)
    fill[source] -= moved
    fill[to] += moved


def pack_group(sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset in it) of every piece of one group."""
    if not len(sizes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    bins = exchange(sizes, best_fit(sizes, most), most)
    order = np.argsort(bins, kind="stable")
    ends = np.cumsum(sizes[order])
    first = np.r_[True, np.diff(bins[order]) != 0]
    before = (ends - sizes[order])[first]
    offsets = np.empty(len(sizes), np.int64)
    offsets[order] = ends - sizes[order] - np.repeat(before, np.diff(np.r_[np.flatnonzero(first), len(sizes)]))
    return bins, offsets


def _packed(pieces: pd.DataFrame, most: int, first_sequence: int) -> pd.DataFrame:
    """One group's pieces with their places; its sequences are numbered from ``first_sequence``."""
    sizes = pieces["length"].to_numpy(np.int64)
    bins, offsets = pack_group(sizes, most)
    fill = np.bincount(bins, sizes, minlength=1).astype(np.int64)
    return pieces.assign(sequence_id=first_sequence + bins, offset=offsets, sequence_tokens=fill[bins])


def pack(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id, offset, sequence_tokens`` to pieces with a ``length`` of at most ``most`` tokens.

    The offsets of a sequence's pieces run gapless from 0. Each row is placed once, repeated rows too; an empty
    table gives an empty result. Groups form where the pieces are read, so that token ids aren't shuffled; only what
    underfull sequences hold is dealt anew.
    """
    names = pieces.columns
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    placed = f"{ddl}, sequence_id long, offset long, sequence_tokens long"

    def where_read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, next_sequence = pd.DataFrame(), TaskContext.get().partitionId() << 32
        for batch in batches:
            held = pd.concat([held, batch]) if len(held) else batch
            while len(held) >= GROUP_PIECES:
                yield _packed(held[:GROUP_PIECES], most, next_sequence)
                held, next_sequence = held[GROUP_PIECES:], next_sequence + GROUP_PIECES
        if len(held):
            yield _packed(held, most, next_sequence)

    def anew(group: pd.DataFrame) -> pd.DataFrame:
        return _packed(group[names], most, -(int(group["group_no"].iloc[0]) + 1) << 32)

    first = kept(kept(pieces).mapInPandas(where_read, placed))
    full = F.col("sequence_tokens") == most
    rest = first.where(~full).select(*names)
    groups = max(1, -(-rest.count() // GROUP_PIECES))
    dealt = rest.withColumn("group_no", F.monotonically_increasing_id() % groups)
    # A fixed count, since small partitions would be merged, and their groups packed one after the other.
    dealt = dealt.repartition(-(-groups // 8), "group_no")
    return first.where(full).unionByName(dealt.groupBy("group_no").applyInPandas(anew, placed))
