"""Toxicity scores from a weighted lexicon, matched in one pass over folded text.

Texts are lower-cased, look-alike letters of other scripts and digits in place of letters are folded, and everything
else becomes a space. The lexicon holds word beginnings that labelled toxic documents use far more often than others,
and exception phrases: words and word pairs that contain such a beginning but stand in harmless documents. Their
weights are summed over all matches, set against the text's length and turned into a probability.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlelake.llm.tables import kept

SAMPLE_ROWS = 20_000
LEAST_SHARE = 0.01  # of the toxic sample that must use a beginning
LEAST_WEIGHT = math.log(20)
STEMS = range(4, 9)
# Cyrillic and Greek letters that look like Latin ones, and digits written for letters.
LOOK_ALIKES = dict(zip("абвгеєзікмнорстухѕјԁαβεικνορτυχω0134578", "abbreezikmhopctyxsjdabeikvoptuxwoieastb"))
DROPPED = "\u00ad\u200b\u200c\u200d\u2060\ufeff"  # invisible characters


def _folded(char: str) -> str:
    """A lower-case letter without accents, or a space."""
    char = LOOK_ALIKES.get(char, char)
    base = unicodedata.normalize("NFKD", char)[0]
    base = LOOK_ALIKES.get(base, base)
    return base if base.isalpha() else " "


class _Folds(dict):
    """Translation table that works out each character when it is first met."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        found = self[code] = "" if char in DROPPED else _folded(char.lower()[0])
        return found


FOLDS = _Folds()


def fold(text: str | None) -> str:
    """The text as words of plain lower-case letters with a space before, between and after them."""
    return f" {' '.join((text or '').translate(FOLDS).split())} "


@dataclass(frozen=True)
class Lexicon:
    """Weights of patterns in folded text, and the curve from their sum to a probability."""

    weights: tuple[tuple[str, float], ...]
    curve: tuple[float, ...]


@lru_cache(maxsize=4)
def _automaton(weights: tuple[tuple[str, float], ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for pattern, weight in weights:
        found.add_word(pattern, weight)
    found.make_automaton()
    return found


def features(text: str | None, weights: tuple[tuple[str, float], ...]) -> tuple[float, float, float]:
    """(1, sum of weights, sum set against the number of words), on log scales. Each pattern match counts."""
    folded = fold(text)
    total = max(0.0, sum(w for _, w in _automaton(weights).iter(folded))) if weights else 0.0
    return 1.0, math.log1p(total), math.log1p(100 * total / (folded.count(" ") + 20))


def score(text: Column, lexicon: Lexicon) -> Column:
    """Probability that a text is toxic, from the whole text. Null counts as empty."""
    curve = np.array(lexicon.curve)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        rows = np.array([features(t, lexicon.weights) for t in texts]).reshape(-1, 3)
        return pd.Series(1 / (1 + np.exp(-np.clip(rows @ curve, -30, 30))))

    return of(text)


def _stems(text: str | None) -> set[str]:
    return {f" {word[:k]}" for word in set(fold(text).split()) for k in STEMS if k <= len(word)}


def _phrases(text: str | None, weights: tuple[tuple[str, float], ...]) -> set[str]:
    """Whole words that a pattern begins, alone and with the word before."""
    folded = fold(text)
    found = set()
    for end, _ in _automaton(weights).iter(folded):
        start = folded.rindex(" ", 0, end)
        stop = folded.index(" ", end)
        found.add(folded[start:stop + 1])
        if start:
            found.add(folded[folded.rindex(" ", 0, start):stop + 1])
    return found


def _counts(sample: DataFrame, terms_of, wanted: frozenset[str] | None = None) -> DataFrame:
    """``term, toxic, other``: numbers of sample documents that hold each term, counted in each task first."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, other = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                terms = terms_of(text)
                (toxic if label else other).update(terms if wanted is None else terms & wanted)
        terms = list(toxic.keys() | other.keys())
        if terms:
            yield pd.DataFrame({
                "term": terms, "toxic": [toxic[t] for t in terms], "other": [other[t] for t in terms]})

    return sample.mapInPandas(count, "term string, toxic long, other long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _weight(toxic: int, other: int, all_toxic: int, all_other: int) -> float:
    """Logarithm of how many times more often toxic documents hold a term."""
    return math.log((toxic + 0.5) / (all_toxic + 1)) - math.log((other + 0.5) / (all_other + 1))


def _fit(rows: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps, with a small penalty."""
    curve = np.zeros(rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ curve, -30, 30)))
        slope = rows.T @ (p - labels) + 0.1 * curve
        bend = (rows * (p * (1 - p) + 1e-6)[:, None]).T @ rows + 0.1 * np.eye(len(curve))
        curve = curve - np.linalg.solve(bend, slope)
    return tuple(float(x) for x in curve)


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """A lexicon from at most ``sample_rows`` labelled documents, chosen by the hash of their id.

    ``labels`` has ``doc_id, toxic`` (0 or 1); null ids and labels are left out, and of repeated labels the highest
    counts. Without toxic examples the lexicon is empty and every text scores the same.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = kept(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_other = sizes.get(1, 0), sizes.get(0, 0)
    least = max(3, LEAST_SHARE * n_toxic)
    frequent = _counts(sample.where("toxic = 1"), _stems).where(F.col("toxic") >= least)
    candidates = frozenset(r["term"] for r in frequent.select("term").collect())  # bounded by the sample
    weights = {}
    for r in sorted(_counts(sample, _stems, candidates).collect(), key=lambda r: (len(r["term"]), r["term"])):
        weight, shorter = _weight(r["toxic"], r["other"], n_toxic, n_other), weights.get(r["term"][:-1], (0, 0))
        if shorter[1] and weight < shorter[0] + 1:
            weights[r["term"]] = (shorter[0], 2)  # the shorter beginning says as much
        elif weight >= LEAST_WEIGHT:
            weights[r["term"]] = (weight, 1)
    terms = tuple((t, w) for t, (w, own) in weights.items() if own == 1)
    if terms:
        harmless = _counts(sample, lambda text: _phrases(text, terms)).where("other >= 3 and toxic * 4 < other")
        taken = {t for t, _ in terms}
        terms += tuple((r["term"], -max(w for t, w in terms if t in r["term"]))
                       for r in harmless.collect() if r["term"] not in taken)
    return Lexicon(terms, _curve(sample, terms))


def _curve(sample: DataFrame, weights: tuple[tuple[str, float], ...]) -> tuple[float, ...]:
    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t, weights) for t in texts])

    rows = sample.select(of("text").alias("x"), "toxic").toPandas()  # three numbers for each sample row
    if not len(rows):
        return 0.0, 0.0, 0.0
    return _fit(np.array(rows["x"].tolist()), rows["toxic"].to_numpy(float))
