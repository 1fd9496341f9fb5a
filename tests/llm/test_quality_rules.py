"""Counts of the quality rules against plain counting, and their verdicts on made-up texts."""

import random
import re

from candlelake.llm import quality_rules as rules

SPACE = "\x20\x09-\x0D"


def plain(text):
    words = re.findall(f"[^{SPACE}]+", text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(f"[^{SPACE}]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:k] for k, line in enumerate(lines)), len(again))


def test_counts_equal_plain_counting():
    rng = random.Random(5)
    parts = ["a", "b", "é#", "漢 字", "\n", "\n", " \t", "\x0b", "\x85", " ", "$|", "word", "\r\n", "\x1c"]
    for n in [0, 1, 4, 5, 6, 9, 30, 80] * 20:
        text = "".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(n))
        assert rules.counts_of(text) == plain(text), repr(text)


def test_buckets_do_not_depend_on_chunks(monkeypatch):
    text = "The quick brown fox, 漢字 and é. " * 9
    whole = [b for part in rules.buckets(text) for b in part]
    monkeypatch.setattr(rules, "CHUNK", 7)
    assert [b for part in rules.buckets(text) for b in part] == whole
    assert len(whole) == len(text)


def prose(rng, letters):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(3, 7))) for _ in range(60))


def test_verdicts(spark):
    rng = random.Random(8)
    good = [prose(rng, "aeiounrst") for _ in range(200)]
    bad = [prose(rng, "xqzjkwvyé") for _ in range(100)]
    odd = ["one two three", "", None, "again and again and " * 20, good[0], "ab cd " + "x" * 3_000_000]
    texts = good + bad + odd
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n int, score string")
    ids = spark.createDataFrame([(i,) for i in range(0, 200, 2)] * 2 + [(None,), (10_000,)], "doc_id long")
    rows = {row["doc_id"]: row for row in rules.judged(frame, ids).collect()}
    assert len(rows) == len(texts)
    assert sum(rows[i]["kept"] for i in range(200)) >= 195
    assert not any(rows[i]["kept"] for i in range(200, 300))
    assert [rows[300 + k]["base_failed"] for k in range(6)] == [True, True, True, True, False, True]
    assert rows[304]["kept"] == rows[0]["kept"] and rows[304]["score"] == rows[0]["score"]
    for i, text in enumerate(texts):
        assert tuple(rows[i][name] for name in rules.COUNTS) == (plain(text or "") if len(text or "") < 10_000 else (3, 3_000_004, 0, 0, 0))


def test_no_trusted_and_no_documents(spark):
    frame = spark.createDataFrame([(1, "ten words are enough to be kept by these rules here"), (1, None)], "doc_id long, text string")
    none = frame.select("doc_id").limit(0)
    assert sorted(row["kept"] for row in rules.judged(frame, none).collect()) == [False, True]
    assert rules.judged(frame.limit(0), none).count() == 0
