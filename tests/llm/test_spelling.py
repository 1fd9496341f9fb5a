"""Spelling variants against comparing every word with every other. The words are made up for the tests."""

import random
from collections import Counter

import pytest

from candlelake.llm import spelling


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def plain(words):
    counts = {w: n for w, n in Counter(w for w in words if w).items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in counts if is_near(v, w)] for w in counts}
    best = {w: min(own, key=lambda v: (-counts[v], v)) for w, own in near.items() if own}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


@pytest.mark.parametrize("ranges", [1, 30, 4096])
def test_variants_equal_comparing_all_words(spark, monkeypatch, ranges):
    monkeypatch.setattr(spelling, "RANGES", ranges)
    rng = random.Random(ranges)
    known = ["".join(rng.choice("abé") for _ in range(rng.randint(4, 8))) for _ in range(150)]
    known += ["aaaaa", "aaaaaa", "aaaaaaa", "ÿÿÿÿÿ", "ÿÿÿÿ", "z" * 3000, "z" * 2999 + "y"]
    words = [w for w in known for _ in range(rng.choice([1, 2, 3, 3, 4, 6, 7, 12, 13, 30]))] + [None] * 5
    frame = spark.createDataFrame([(w, 1, "x") for w in words], "word string, id int, root string")
    found = spelling.variants(frame).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == plain(words)


def test_words_of_texts(spark):
    texts = ["Don't PANIC, Éa×b÷c straße2x", None, "", "漢字 only", "a" * 100_000]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, word int")
    found = [tuple(row) for row in spelling.words_of(frame).collect()]
    assert sorted(found) == sorted([(0, w) for w in ("don", "t", "panic", "Éa×b÷c", "straße", "x")] + [(3, "only"), (4, "a" * 100_000)])
    assert spelling.variants(spelling.words_of(frame.where("doc_id = 2"))).count() == 0
