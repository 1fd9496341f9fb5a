"""Exact search for the highest inner products with M-trees.

Vectors are lifted by one coordinate so that all have the same length; then a higher inner product with a query is a
smaller distance to it, and distances obey the triangle inequality. Blocks of vectors each get a tree of pages: a page
has a centre, the radius that covers everything below it, and the distance to the centre above. Queries visit pages
from the most promising one on and leave out, by these stored distances, what can't hold a result.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake.llm.tables import kept

NEAREST = 5
TREE_VECTORS = 4096
PAGE_ENTRIES = 128
QUERY_BLOCK = 4096
SLACK = 1e-6  # more than rounding can add to a distance
NO_ID = 2**63 - 1


@dataclass
class Page:
    """Entries below one centre: vectors in a leaf, else pages. ``to_centre`` has each entry's distance to it."""

    centre: np.ndarray
    radius: float
    to_centre: np.ndarray
    rows: np.ndarray | None = None
    pages: list[Page] = field(default_factory=list)
    centres: np.ndarray | None = None
    radii: np.ndarray | None = None


def distances(points: np.ndarray, one: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - one) ** 2).sum(axis=-1))


def build(points: np.ndarray, rows: np.ndarray, rng: np.random.Generator) -> Page:
    """A tree over ``points[rows]``; each level hands its points to the nearest of up to ``PAGE_ENTRIES`` centres."""
    centre = points[rows[np.argmin(distances(points[rows], points[rows].mean(0)))]]
    away = distances(points[rows], centre)
    if len(rows) <= PAGE_ENTRIES or away.max() == 0:
        return Page(centre, float(away.max()), away, rows=rows)
    seeds = points[rng.choice(rows, min(PAGE_ENTRIES, -(-2 * len(rows) // PAGE_ENTRIES)), replace=False)]
    nearest = np.argmin(((seeds ** 2).sum(1) - 2 * points[rows] @ seeds.T), axis=1)
    parts = [rows[nearest == k] for k in range(len(seeds)) if (nearest == k).any()]
    if len(parts) == 1:  # equal seeds: cut in the middle of the order by distance
        parts = np.array_split(rows[np.argsort(away, kind="stable")], 2)
    pages = [build(points, part, rng) for part in parts]
    centres = np.stack([p.centre for p in pages])
    return Page(centre, float(away.max()), distances(centres, centre), pages=pages, centres=centres,
                radii=np.array([p.radius for p in pages]))


class Best:
    """The best results so far: highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]

    def reach(self, length2: float) -> float:
        """Distance beyond which nothing can enter; ``length2`` is what a score of 0 means as squared distance."""
        if len(self.scores) < self.k:
            return np.inf
        return float(np.sqrt(max(0.0, length2 - 2 * self.scores[-1]))) + SLACK


def search(tree: Page, points: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, most2: float, k: int) -> Best:
    """The ``k`` best rows of a tree for a query, without row ``own``; ``most2`` is the squared length of all points."""
    best, lifted = Best(k), np.append(query, 0.0)
    length2 = float(query @ query) + most2
    waiting = [(0.0, 0, float(distances(tree.centre, lifted)), tree)]
    n = 1
    while waiting:
        least, _, to_page, page = heapq.heappop(waiting)
        reach = best.reach(length2)
        if least > reach:
            break
        if page.rows is not None:
            near = page.rows[np.abs(page.to_centre - to_page) <= reach]
            near = near[near != own]
            best.add(points[near, :-1] @ query, ids[near])
            continue
        for i in np.flatnonzero(np.abs(page.to_centre - to_page) - page.radii <= reach):
            away = float(np.sqrt(((page.centres[i] - lifted) ** 2).sum()))
            if away - page.radii[i] <= reach:
                heapq.heappush(waiting, (max(least, away - page.radii[i]), n, away, page.pages[i]))
                n += 1
    return best


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Components as whole numbers, ``floor(scale * x)``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def _matrix(vectors, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for k, v in enumerate(vectors):
        out[k, :len(v)] = v
    return out


def highest_products(vectors: DataFrame, is_query: Column, k: int = NEAREST) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query row its ``k`` best other rows of ``vectors``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; shorter vectors count as filled up with
    zeros. Equal scores go to the smaller id, null ids last. Every row is a candidate of its own, repeated rows too,
    and a query only leaves out its own row. Queries go out in blocks of bounded size.
    """
    rows = kept(vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), "vector",
                               F.coalesce(is_query, F.lit(False)).alias("is_query")))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, width, most2, n_queries = rows.agg(
        F.count(F.lit(1)), F.max(F.size("vector")), F.max(squares), F.count_if("is_query")).first()
    schema = "query long, query_id long, vec_id long, score long"
    if not n or not n_queries:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    trees, blocks = -(-n // TREE_VECTORS), -(-n_queries // QUERY_BLOCK)
    dealt = rows.select("row", "vec_id", "vector", (F.col("row") % trees).alias("tree"))
    found = None
    for block in range(blocks):
        chosen = rows.where(F.col("is_query") & (F.pmod(F.xxhash64("row"), F.lit(blocks)) == block)).toPandas()
        sent = rows.sparkSession.sparkContext.broadcast(
            (chosen["row"].to_numpy(), chosen["vec_id"].to_numpy(), _matrix(chosen["vector"], width)))

        def answer(part: pd.DataFrame) -> pd.DataFrame:
            base = _matrix(part["vector"], width)
            points = np.column_stack([base, np.sqrt(np.maximum(0, most2 - (base ** 2).sum(1)))])
            ids = part["vec_id"].astype("Int64").fillna(NO_ID).to_numpy(np.int64)
            tree = build(points, np.arange(len(part)), np.random.default_rng(0))
            at = {row: i for i, row in enumerate(part["row"])}
            out = []
            for row, query_id, query in zip(*sent.value):
                best = search(tree, points, ids, query, at.get(row, -1), most2, k)
                out += [(row, query_id, i, int(s)) for i, s in zip(best.ids, best.scores)]
            return pd.DataFrame(out, columns=["query", "query_id", "vec_id", "score"])

        part = dealt.groupBy("tree").applyInPandas(answer, schema)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.nullif("vec_id", F.lit(NO_ID)).alias("vec_id"), "score")
