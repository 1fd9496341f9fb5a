"""Main text of web pages, extracted by a wrapper that is inferred for each host.

A page is read as blocks of text in slots: places named by the elements around them. Its main slots are those of the
article, chosen from the slots that the page itself has. The main blocks of a host's pages are aligned one page after
the other into a wrapper, a regular expression without alternatives. Blocks that the pages share are its constants;
where texts differ it has text slots; what only some pages have is optional, and a run of slots that repeats is folded
into one group. A page's main text is what stands outside the constants.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.llm.tables import kept
from candlelake.llm.url_filter import host_and_path

TAG = re.compile(r"<(?:!--.*?(?:-->|\Z)|([/!?]?)([a-zA-Z][\w:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>)", re.S)
UNFINISHED = re.compile(r"<[/!?a-zA-Z][^>]*\Z")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "select"}
VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr", "br"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
CLOSED_BY_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
ASIDE_TAGS = {"nav", "header", "footer", "aside", "button", "dialog", "head", "menu"}
ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "comment", "comments", "consent",
               "cookie", "cookies", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
               "popup", "promo", "related", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe"}
ASIDE_FORMS = {"form"}
WHOLE_PAGE = {"html", "body"}
MAIN = {"article", "main"}
AROUND = 0.9  # an element with this share of a page's text is around the page, whatever its name
PAGES_A_GROUP = 64  # pages, and later wrappers, that one task aligns at a time
TEMPLATE_SHARE = 0.9  # share of the pages with a slot that repeat a constant there
COMMON = 0.5  # share of all pages of the host that have it
WORDS_A_PAGE = 5  # a constant of n words needs n / 5 pages, as longer texts are likelier quoted than template
LONGEST_PERIOD = 3  # slots in a repeated group
LEAST_OWN = 0.2  # share of a page's main text


def chunks(page: str | None) -> list[tuple[str, str]]:
    """``(slot, text)`` in page order. Text that starts a new block starts with a line break."""
    page = page or ""
    found: list[tuple[str, str]] = []
    above: list[tuple[str, str]] = []  # open block elements: tag and name
    links, at, edge = 0, 0, True

    def add(text: str) -> None:
        nonlocal edge
        if text:
            slot = "/".join(name for _, name in above) + ("/a" if links else "")
            found.append((slot, ("\n" if edge else "") + html.unescape(text)))
            edge = False

    while match := TAG.search(page, at):
        add(page[at:match.start()])
        at = match.end()
        kind, tag, rest = match[1], (match[2] or "").lower(), match[3]
        if not tag or kind in ("!", "?"):
            continue
        if tag in RAW and not kind:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at, edge = (end.end() if end else len(page)), edge or tag != "svg"
        elif tag == "a":
            links = 0 if kind else 1
        elif tag not in INLINE:
            edge = True
            if kind:
                at_tag = next((k for k in range(len(above) - 1, -1, -1) if above[k][0] == tag), None)
                if at_tag is not None:
                    del above[at_tag:]
                    links = 0
            elif tag not in VOID:
                if tag in CLOSED_BY_ITSELF and above and above[-1][0] == tag:
                    above.pop()
                words = re.findall(r"[a-z]+", " ".join(NAMES.findall(rest)).lower())
                above.append((tag, ".".join([tag, *words])))
    add(UNFINISHED.sub("", page[at:]))
    return found


def main_slots(sizes: dict[str, int]) -> set[str]:
    """Slots of the article among a page's slots with the length of their text.

    They lie outside menus, notices and the like, and within an article element if the page has one with text.
    Without such an element, slots that hold nothing but links are left out. Names and forms around nearly all of the
    text, such as a body with the class ``has-sidebar``, say nothing about it.
    """
    slots = {slot: [part.split(".") for part in slot.split("/")] for slot in sizes}
    body = {slot: parts for slot, parts in slots.items() if not any(tag in ASIDE_TAGS for tag, *_ in parts)}

    def within(some: dict[str, list[list[str]]]) -> dict[str, list[list[str]]]:
        """Those of the slots that aren't in an element named as an aside."""
        below = Counter()
        for slot, parts in some.items():
            for k in range(len(parts)):
                below[str(parts[:k + 1])] += sizes[slot]
        most = AROUND * sum(sizes[slot] for slot in some)

        def aside(parts: list[list[str]], k: int) -> bool:
            tag, *words = parts[k]
            named = tag in ASIDE_FORMS or tag not in WHOLE_PAGE and ASIDE_WORDS.intersection(words)
            return bool(named) and below[str(parts[:k + 1])] < most

        return {slot: parts for slot, parts in some.items() if not any(aside(parts, k) for k in range(len(parts)))}

    article = within({slot: parts for slot, parts in body.items() if any(tag in MAIN for tag, *_ in parts)})
    if article:
        return set(article)
    rest = within(body)
    return {slot for slot in rest if not slot.endswith("/a") or slot[:-2] in rest}


def blocks(page: str | None) -> list[tuple[str, str]]:
    """``(slot, text)`` of the main blocks in page order: references decoded, white space as single spaces."""
    found = chunks(page)
    sizes = Counter()
    for slot, text in found:
        if text.strip():
            sizes[slot] += len(text)
    wanted = main_slots(sizes)
    out: list[tuple[str, list[str]]] = []
    edge = True
    for slot, text in found:
        edge = edge or text.startswith("\n")
        if slot in wanted:
            if edge:
                out.append((slot.removesuffix("/a"), []))
            out[-1][1].append(text)
        edge = slot not in wanted
    return [(slot, text) for slot, parts in out if (text := " ".join("".join(parts).split()))]


def _hash(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\n".join(parts)) - 2**63


TEXT = 0


class Item(NamedTuple):
    """A part of a wrapper: a constant block, or a text slot."""

    slot: int
    block: int  # hash of slot and text, or TEXT; not null, since pandas would then read hashes as floats
    words: int
    pages: int  # that have it; it is optional if the wrapper has more


WRAPPER = ("host string, part long, pages long, items array<struct<slot: long, block: long, words: long, pages: long>>, "
           "slots array<struct<slot: long, pages: long>>")


def rising(places: list[int]) -> list[int]:
    """Indexes of a longest rising subsequence."""
    ends: list[int] = []  # smallest last place of a subsequence of each length, and its index
    at: list[int] = []
    before: list[int] = []
    for k, place in enumerate(places):
        length = bisect_left(ends, place)
        ends[length:length + 1] = [place]
        at[length:length + 1] = [k]
        before.append(at[length - 1] if length else -1)
    found, k = [], at[-1] if at else -1
    while k >= 0:
        found.append(k)
        k = before[k]
    return found[::-1]


def aligned(left: Iterable[object], right: Iterable[object]) -> list[tuple[int, int]]:
    """Places of equal keys in both, rising in both. The nth repeat of a key only meets the nth."""
    def numbered(keys: Iterable[object]) -> Iterator[tuple[object, int]]:
        seen = Counter()
        for key in keys:
            yield key, seen[key]
            seen[key] += 1

    places = {key: k for k, key in enumerate(numbered(left))}
    pairs = [(places[key], k) for k, key in enumerate(numbered(right)) if key in places]
    return [pairs[k] for k in rising([place for place, _ in pairs])]


def joined(left: list[Item], right: list[Item]) -> list[Item]:
    """One wrapper for both: equal items meet, and the others become optional where they stand."""
    out: list[Item] = []
    i = j = 0
    for to_i, to_j in aligned([item[:2] for item in left], [item[:2] for item in right]):
        out += left[i:to_i] + right[j:to_j]
        out.append(left[to_i]._replace(pages=left[to_i].pages + right[to_j].pages))
        i, j = to_i + 1, to_j + 1
    return out + left[i:] + right[j:]


def resolved(items: list[Item], slots: dict[int, int], pages: int, strictness: float = 1.0) -> list[Item]:
    """The wrapper with text slots for blocks that too few pages share, and repeated groups of slots folded."""
    out: list[Item] = []
    for item in items:
        if item.block != TEXT and item.pages >= strictness * max(TEMPLATE_SHARE * slots[item.slot], COMMON * pages):
            out.append(item)
            continue
        out.append(Item(item.slot, TEXT, 0, item.pages))
        for period in range(1, LONGEST_PERIOD + 1):
            group, last = out[-2 * period:-period], out[-period:]
            if [part[:2] for part in group] == [part[:2] for part in last] and all(part.block == TEXT for part in last):
                out[-2 * period:] = [a._replace(pages=max(a.pages, b.pages)) for a, b in zip(group, last)]
                break
    return out


def wrappers(pages: DataFrame) -> DataFrame:
    """``host, pages, items, slots`` for ``host, html``: each host's wrapper, with the number of pages that have each slot.

    Pages with the same blocks count once, as they are copies of one article. At most some 64 pages are aligned in
    one task, then their wrappers in the same way until each host has one, so that hosts may have any number of pages.
    """
    @F.pandas_udf("array<struct<slot: long, block: long, words: long, pages: long>>")
    def read(html_pages: pd.Series) -> pd.Series:
        return pd.Series([[{"slot": _hash(slot), "block": _hash(slot, text), "words": text.count(" ") + 1, "pages": 1}
                           for slot, text in blocks(page)] for page in html_pages], dtype=object)

    def align(parts: pd.DataFrame) -> pd.DataFrame:
        items: list[Item] = []
        slots = Counter()
        for row in parts.sort_values("order").itertuples():
            own = [Item(**item) for item in row.items]
            items = joined(items, own)
            slots.update({item["slot"]: item["pages"] for item in row.slots})
        total = int(parts["pages"].sum())
        # A group differs from the whole host by chance, so it only resolves what is far from a constant.
        items = resolved(items, slots, total, strictness=0.5)
        left = {item.slot for item in items if item.block != TEXT}
        return pd.DataFrame([{
            "host": parts["host"].iloc[0], "part": int(parts["part"].iloc[0]), "pages": total,
            "items": [item._asdict() for item in items],
            "slots": [{"slot": slot, "pages": n} for slot, n in slots.items() if slot in left or n >= COMMON / 2 * total]}])

    own = pages.select("host", read("html").alias("items")).select("host", "items", F.xxhash64("items").alias("order"))
    own = kept(own.where(F.size("items") > 0).groupBy("host", "order").agg(F.min("items").alias("items")))
    counts = own.groupBy("host").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    most = counts.agg(F.max("n")).first()[0] or 0
    own = own.join(counts, "host").select(
        "host", "order", "items", F.lit(1).cast("long").alias("pages"), "n",
        F.expr("transform(array_distinct(items.slot), slot -> struct(slot, 1L as pages))").alias("slots"),
        F.col("order").alias("part"))
    while True:
        own = own.withColumn("n", F.ceil(F.col("n") / PAGES_A_GROUP)).withColumn("part", F.expr("pmod(part, n)"))
        # Dealt by part too: after the join, a host's parts would otherwise all stay in one task.
        found = own.repartition("host", "part").groupBy("host", "part").applyInPandas(align, WRAPPER)
        most = -(-most // PAGES_A_GROUP)
        if most <= 1:
            return found.drop("part")
        found = kept(found)
        parts = found.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
        own = found.join(parts, "host").withColumn("order", F.col("part"))


def templates(found: DataFrame) -> DataFrame:
    """``host, template`` for wrappers: the constants of each in page order."""
    @F.pandas_udf("array<long>")
    def constants(pages: pd.Series, items: pd.Series, slots: pd.Series) -> pd.Series:
        out = []
        for n, own, counts in zip(pages, items, slots):
            left = resolved([Item(**item) for item in own], {c["slot"]: c["pages"] for c in counts}, n)
            out.append([item.block for item in left if item.block != TEXT and item.words <= WORDS_A_PAGE * item.pages])
        return pd.Series(out, dtype=object)

    return found.select("host", constants("pages", "items", "slots").alias("template")).where(F.size("template") > 0)


def own_text(page: str | None, template: list[int]) -> str:
    """The page's main text outside the constants of its host's wrapper, wherever it repeats them.

    Where nearly all text is constant, the host's pages are copies of one article, and all of it stays.
    """
    found = blocks(page)
    everything = [text for _, text in found]
    if not template:
        return " ".join(everything)
    keys = [_hash(slot, text) for slot, text in found]
    constant = {keys[k] for _, k in aligned(template, keys)}
    own = [text for key, text in zip(keys, everything) if key not in constant]
    return " ".join(own if sum(map(len, own)) >= LEAST_OWN * sum(map(len, everything)) else everything)


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``page_id, url, html``; null pages and pages without main text are empty.

    Pages without a host in their URL have no template in common.
    """
    own = pages.select("page_id", "url", "html", host_and_path(F.col("url"))[0].alias("host"))
    found = kept(templates(wrappers(own.where("host != ''").select("host", "html"))))

    @F.pandas_udf("string")
    def text(html_pages: pd.Series, host_templates: pd.Series) -> pd.Series:
        return pd.Series([own_text(page, [] if template is None else list(template))
                          for page, template in zip(html_pages, host_templates)], dtype=object)

    return own.join(found, "host", "left").select("page_id", "url", text("html", "template").alias("text"))
