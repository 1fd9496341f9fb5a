"""Personal data and credentials in text, by patterns and a semi-Markov conditional random field.

Emails, IP addresses, card and phone numbers have fixed patterns. Credentials don't: the field cuts the whole text into
segments and gives each a kind, weighing whole segments, and takes the best cut altogether. It learns from found patterns
and from typical credentials, and adds the credentials it finds elsewhere.

Most segments can't be in the best cut, whatever stands beside them: bounds of the learned weights tell it of all words
without digits, secret names or pattern matches, and scores of others. The cut is only searched for where segments are
left; the outcome is that of a search through all words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
CREDENTIAL = "credential"
LABELS = ("", *KINDS, CREDENTIAL)
MOST_WORDS = 4  # of one segment
SAMPLE_WINDOWS = 1_500
LONGEST_WINDOW = 2_000  # characters of a training window
PLAIN_WORDS = 8  # of a training window without anything known
BLOCK = 50_000  # words scored at once
EPOCHS = 12
SPACE, DIGIT_CHAR, UPPER, LETTER, EDGE, SIGN, QUOTE = (1 << k for k in range(7))

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
# What typical credentials look like: a named secret with its value, and access keys of fixed form.
TYPICAL = re.compile(r"""\b(?:password|passwd|secret|token|api_?key)\s*[=:]\s*["']?[A-Za-z0-9+/_-]{8,}["']?|\b[A-Z]{4}[0-9A-Z]{16}\b""")
NAMED = re.compile(r"pass|secret|token|key|auth|pwd", re.I)
EDGES = ".,;:!?()"

Span = tuple[int, int, str]


def digits_of(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def is_card(text: str) -> bool:
    digits = digits_of(text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def is_phone(text: str) -> bool:
    return 9 <= len(digits_of(text)) <= 15


def emails(text: str) -> Iterator[Span]:
    """Matches of a name, an at sign and a domain with a dot, read outwards from each at sign."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            yield start, last, "email"
        at = text.find("@", last)


def pattern_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of all pattern matches, by start, then in the order of ``KINDS``."""
    found = list(emails(text))
    if DIGIT.search(text):
        for kind, pattern, valid in (("ip", IP, is_ip), ("card", CARD, is_card), ("phone", PHONE, is_phone)):
            found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if valid(m[0])]
    return sorted(found, key=lambda s: (s[0], LABELS.index(s[2])))


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """What each character is, as a sum of kinds; there are no letters or digits after the listed ones."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x32400):
        char = chr(code)
        table[code] = (SPACE * char.isspace() + DIGIT_CHAR * char.isdigit() + UPPER * char.isupper() + LETTER * char.isalpha()
                       + EDGE * (char in EDGES) + SIGN * (char in "=:") + QUOTE * (char in "\"'"))
    return table


def kinds_of(text: str) -> np.ndarray:
    return character_kinds()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]


def words_of(text: str) -> np.ndarray:
    """Start and end of every word."""
    apart = np.concatenate([[True], kinds_of(text) & SPACE > 0, [True]])
    return np.flatnonzero(apart[1:] != apart[:-1]).reshape(-1, 2)


def core(text: str, start: int, end: int) -> tuple[int, int]:
    """A segment without the punctuation at its edges."""
    while start < end and text[start] in EDGES:
        start += 1
    while end > start and text[end - 1] in EDGES:
        end -= 1
    return start, end


N_FEATURES = 18
LENGTH = 14  # the feature that counts further words
RANGED = (8, 9, 15, 16)  # features between 0 and 1 that words without digits, names and matches can have


def segment_features(text: str, words: np.ndarray, spans: list[Span]) -> np.ndarray:
    """Features of the segment of ``l + 1`` words that ends with word ``k``, at ``[k, l]``.

    They describe a whole segment: its form, its characters and whether it is one of the pattern matches in ``spans``.
    """
    out = np.zeros((len(words), MOST_WORDS, N_FEATURES))
    if not len(words):
        return out
    first, own = int(words[0, 0]), text[words[0, 0]:words[-1, 1]]
    kinds, places = kinds_of(own), np.arange(len(own))
    is_digit = kinds & DIGIT_CHAR > 0
    inner, parting = kinds & (EDGE | SPACE) == 0, kinds & (SIGN | SPACE | QUOTE) > 0
    next_inner = np.minimum.accumulate(np.where(inner, places, len(own))[::-1])[::-1]
    after_inner, after_parting, after_unquoted = (
        np.maximum.accumulate(np.where(mask, places + 1, 0)) for mask in (inner, parting, kinds & QUOTE == 0))
    sums = [np.concatenate([[0], np.cumsum(mask)]) for mask in (
        is_digit, kinds & UPPER > 0, kinds & LETTER > 0, kinds & SIGN > 0, np.append(is_digit[1:] != is_digit[:-1], False))]
    names = np.array([m.span() for m in NAMED.finditer(own)] + [(len(own) + 1, len(own) + 21)])
    cores = np.zeros((len(words), MOST_WORDS, 2), np.int64)
    for length in range(min(MOST_WORDS, len(words))):
        ends = words[length:, 1] - first
        start = np.minimum(next_inner[words[:len(words) - length, 0] - first], ends)
        end = np.maximum(after_inner[ends - 1], start)
        cores[length:, length] = np.stack([start, end], 1) + first
        n = np.maximum(end - start, 1)
        digits, upper, letters, signs = (total[end] - total[start] for total in sums[:4])
        changes = sums[4][np.maximum(end - 1, start)] - sums[4][start]
        named = names[np.searchsorted(names[:, 0], start), 1] <= np.minimum(start + 20, end)
        value_end = np.maximum(after_unquoted[end - 1], start)
        value = value_end - np.maximum(after_parting[value_end - 1], start)
        mixed = (digits > 0) & (letters > 0)
        out[length:, length] = np.stack([
            np.ones(len(n)), *np.zeros((len(KINDS), len(n))), named & (signs > 0), named, digits / n, upper / n, letters / n,
            changes / n, mixed & (value >= 16), digits > 0, mixed & (value >= 8), np.full(len(n), length),
            np.minimum(n, 60) / 60, value >= 8, named & (signs > 0) & (value >= 8)], 1)
    for start, end, kind in spans:
        if first <= start and end <= words[-1, 1]:
            k, last = np.searchsorted(words[:, 0], (start, end - 1), "right") - 1
            if last - k < MOST_WORDS and tuple(cores[last, last - k]) == (start, end):
                out[last, last - k, LABELS.index(kind)] = 1
    return out


def _scores(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of every segment and label. Words outside of entities stand alone, and no segment starts too early."""
    scores = features @ weights.T
    scores[:, 1:, 0] = -np.inf
    for k in range(min(len(scores), MOST_WORDS - 1)):
        scores[k, k + 1:] = -np.inf
    return scores


def undecided(scores: np.ndarray, follow: np.ndarray) -> np.ndarray:
    """Whether each word lies in a segment that could be an entity in the best cut.

    A segment can't if leaving its words outside of entities is better beside any labels.
    """
    plain = np.concatenate([[0], np.cumsum(scores[:, 0, 0])])
    before = np.maximum(0, (follow - follow[:, :1]).max(axis=0))
    after = np.maximum(0, (follow - follow[:1]).max(axis=1))
    found = np.zeros(len(scores) + 1, int)
    for length in range(min(MOST_WORDS, len(scores))):
        instead = plain[length + 1:] - plain[:len(scores) - length] + length * follow[0, 0]
        best = (scores[length:, length, 1:] + before[1:] + after[1:]).max(axis=1)
        starts = np.flatnonzero(best - instead > -1e-6)
        found[starts] += 1
        found[starts + length + 1] -= 1
    return np.cumsum(found)[:-1] > 0


def _log_sum(x: np.ndarray, axis=None) -> np.ndarray:
    top = np.max(x, axis=axis, keepdims=True)
    top = np.where(np.isfinite(top), top, 0)
    with np.errstate(divide="ignore"):
        return np.squeeze(np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top, axis=axis)


def _expected(scores: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every segment and label, and expected numbers of label pairs, by forward and backward sums."""
    n, _, labels = scores.shape
    ahead = np.full((n + 1, labels), -np.inf)  # all cuts of the first k words that end with a label
    entry = np.full((n + 1, labels), -np.inf)  # the same, before a segment of a label
    entry[0] = 0
    for k in range(n):
        lengths = range(min(MOST_WORDS, k + 1))
        ahead[k + 1] = _log_sum(np.stack([entry[k - length] + scores[k, length] for length in lengths]), axis=0)
        entry[k + 1] = _log_sum(ahead[k + 1][:, None] + follow, axis=0)
    back = np.full((n + 1, labels), -np.inf)  # all cuts of the words from k on, after a label
    back[n] = 0
    start = np.full((n, labels), -np.inf)
    for k in range(n - 1, -1, -1):
        lengths = range(min(MOST_WORDS, n - k))
        start[k] = _log_sum(np.stack([scores[k + length, length] + back[k + length + 1] for length in lengths]), axis=0)
        back[k] = _log_sum(follow + start[k][None, :], axis=1)
    total = _log_sum(ahead[n])
    segments = np.zeros_like(scores)
    for k in range(n):
        for length in range(min(MOST_WORDS, k + 1)):
            segments[k, length] = np.exp(entry[k - length] + scores[k, length] + back[k + 1] - total)
    pairs = sum((np.exp(ahead[k][:, None] + follow + start[k][None, :] - total) for k in range(1, n)), np.zeros_like(follow))
    return segments, pairs


def best_cut(scores: np.ndarray, follow: np.ndarray) -> list[tuple[int, int, int]]:
    """``(first word, last word, label)`` of the best cut into segments."""
    n, _, labels = scores.shape
    best, back = np.full((n + 1, labels), -np.inf), {}
    for k in range(n):
        for length in range(min(MOST_WORDS, k + 1)):
            first = k - length
            before = np.zeros(labels, int)
            entry = np.zeros(labels)
            if first:
                options = best[first][:, None] + follow
                before, entry = options.argmax(axis=0), options.max(axis=0)
            own = entry + scores[k, length]
            for label in np.flatnonzero(own > best[k + 1]):
                best[k + 1, label] = own[label]
                back[k + 1, label] = first, int(before[label])
    found, k, label = [], n, int(best[n].argmax())
    while k:
        first, before = back[k, label]
        found.append((first, k - 1, label))
        k, label = first, before
    return found[::-1]


def plain_words_decided(model: tuple[np.ndarray, np.ndarray]) -> bool:
    """Whether words without digits, secret names and pattern matches can't make up an entity, by bounds of their scores."""
    weights, follow = model
    beside = np.maximum(0, (follow - follow[:, :1]).max(axis=0)) + np.maximum(0, (follow - follow[:1]).max(axis=1))
    most = (weights[:, 0] + np.maximum(weights[:, RANGED], 0).sum(axis=1) + beside)[1:]
    least = weights[0, 0] + np.minimum(weights[0, RANGED], 0).sum()
    return all((most + k * weights[1:, LENGTH]).max() < (k + 1) * least + k * follow[0, 0] for k in range(MOST_WORDS))


def open_blocks(text: str, words: np.ndarray, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """First and last but one of the words around all that have a digit, a secret name or a pattern match."""
    marks = np.concatenate([np.flatnonzero(kinds_of(text) & DIGIT_CHAR), [m.start() for m in NAMED.finditer(text)],
                            *(np.arange(start, end) for start, end, _ in taken)]).astype(np.int64)
    marked = np.unique(np.searchsorted(words[:, 0], marks, "right") - 1)
    apart = np.flatnonzero(np.diff(marked) >= 2 * MOST_WORDS)
    for start, end in zip(marked[np.append(0, apart + 1)], marked[np.append(apart, -1)]) if len(marked) else ():
        yield max(0, start - MOST_WORDS + 1), min(len(words), end + MOST_WORDS)


def known_spans(text: str) -> list[Span]:
    """Typical credentials and pattern matches."""
    return [(m.start(), m.end(), CREDENTIAL) for m in TYPICAL.finditer(text)] + pattern_spans(text)


def known_cut(text: str, words: np.ndarray) -> list[tuple[int, int, int]]:
    """The right cut of a training window, by patterns and typical credentials."""
    spans = known_spans(text)
    found, k = [], 0
    while k < len(words):
        last, label = k, 0
        for start, end, kind in spans:
            inside = [i for i, (a, b) in enumerate(words) if a < end and b > start]
            if inside and inside[0] == k and len(inside) <= MOST_WORDS:
                last, label = inside[-1], LABELS.index(kind)
                break
        found.append((k, last, label))
        k = last + 1
    return found


def train(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Weights of segment features by label, and of label pairs, for the windows in ``texts``."""
    weights, follow = np.zeros((len(LABELS), N_FEATURES)), np.zeros((len(LABELS),) * 2)
    steps_w, steps_f = np.full_like(weights, 1e-2), np.full_like(follow, 1e-2)
    known = []
    for text in texts:
        words = words_of(text)
        features = segment_features(text, words, pattern_spans(text))
        want_w, want_f, last = np.zeros_like(weights), np.zeros_like(follow), None
        for first, end, label in known_cut(text, words):
            want_w[label] += features[end, end - first]
            if last is not None:
                want_f[last, label] += 1
            last = label
        known.append((features, want_w, want_f))
    for _ in range(EPOCHS):
        for features, want_w, want_f in known:
            segments, pairs = _expected(_scores(features, weights), follow)
            up_w = want_w - np.einsum("klt,klf->tf", segments, features) - 1e-3 * weights
            up_f = want_f - pairs - 1e-3 * follow
            steps_w += up_w ** 2
            steps_f += up_f ** 2
            weights += 0.5 * up_w / np.sqrt(steps_w)
            follow += 0.5 * up_f / np.sqrt(steps_f)
    return weights, follow


def training_windows(text: str) -> Iterator[tuple[str, str]]:
    """Kind and text of each known entity with two words on both sides, and one stretch of words from anywhere."""
    words = words_of(text)
    if not len(words):
        return
    places = [(*(np.searchsorted(words[:, 0], (start, end - 1), "right") - 1), kind) for start, end, kind in known_spans(text)]
    anywhere = zlib.crc32(text.encode("utf-8", "replace")) % len(words)
    for first, last, kind in [(k - 2, j + 2, kind) for k, j, kind in places] + [(anywhere, anywhere + PLAIN_WORDS - 1, "")]:
        start, end = words[max(first, 0), 0], words[min(last, len(words) - 1), 1]
        if end - start <= LONGEST_WINDOW:
            yield kind, text[start:end]


def learn(docs: DataFrame, most: int = SAMPLE_WINDOWS) -> tuple[np.ndarray, np.ndarray]:
    """A field trained on at most ``most`` windows of the documents: as many of each kind, chosen by their hash."""
    @F.pandas_udf("array<struct<kind: string, window: string>>")
    def cut_out(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": kind, "window": window} for kind, window in training_windows(t or "")] for t in texts])

    found = docs.select(F.inline(cut_out("text")))
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("window"), "window"))
    chosen = found.withColumn("place", place).where(F.col("place") <= most // len(LABELS))
    return train([r["window"] for r in chosen.orderBy("place", "kind").collect()])


def credential_spans(text: str, model: tuple[np.ndarray, np.ndarray], taken: list[Span], decided: bool = False) -> list[Span]:
    """Credentials that the field finds anywhere in a text and no pattern match in ``taken`` covers.

    ``decided`` is what ``plain_words_decided`` says of the model; the outcome is the same without it.
    """
    weights, follow = model
    words, found = words_of(text), []
    open_words = np.zeros(len(words) + 2, bool)
    for start, end in open_blocks(text, words, taken) if decided else [(0, len(words))]:
        for block in range(start, end, BLOCK):
            first = max(start, block - MOST_WORDS + 1)
            part = words[first:min(end, block + BLOCK)]
            scores = _scores(segment_features(text, part, taken), weights)
            open_words[first + 1:first + 1 + len(part)] |= undecided(scores, follow)
    edges = np.flatnonzero(open_words[1:] != open_words[:-1]).reshape(-1, 2)
    for start, end in edges:
        part = words[max(0, start - 1):end + 1]  # with the decided word on either side
        for first, last, label in best_cut(_scores(segment_features(text, part, taken), weights), follow):
            if LABELS[label] == CREDENTIAL:
                a, b = core(text, int(part[first, 0]), int(part[last, 1]))
                if a < b and not any(x < b and y > a for x, y, _ in taken):
                    found.append((a, b, CREDENTIAL))
    return found


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id``, the number of matches of each pattern, ``base_sha256`` of their list and all ``spans``.

    A span is ``kind:start:end`` in characters, the end not included; lists are in order of start. Null counts as an
    empty text, which has no spans.
    """
    decided = plain_words_decided(model)

    @F.pandas_udf("n array<long>, base string, spans string")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            text = text or ""
            base = pattern_spans(text)
            every = sorted(base + credential_spans(text, model, base, decided), key=lambda s: (s[0], LABELS.index(s[2])))
            kinds = [kind for _, _, kind in base]
            rows.append(([kinds.count(kind) for kind in KINDS], joined(base), joined(every)))
        return pd.DataFrame(rows, columns=["n", "base", "spans"])

    found = docs.select("doc_id", of("text").alias("found"))
    counts: list[Column] = [F.col("found.n")[k].alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(F.col("found.base"), 256).alias("base_sha256"), "found.spans")
