"""Personal data, vectors, URLs and pages over small made-up rows."""

import re
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from candlelake.llm import page_text, personal_data, url_filter, vector_search

# Invented personal data and credentials.
TEXTS = [
    "Mail a.b@mail.example.com, or x@y.z%q@w.example now", "at 10.20.30.40.50.60.70.80 and 300.1.1.1", None, "",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "call +1 (319) 555-5132 x", "no@domain and @home a@b..c",
    "the password=a1b2c3d4e5f6a7b8c9 was", 'my token = "0641917ea4e9feb9cda83477b57ac265" there', "9" * 5000,
]


def plain_spans(text):
    found = []
    for k, (kind, pattern, valid) in enumerate((
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: max(map(int, t.split("."))) <= 255),
            ("card", r"[0-9]([\x20-]?[0-9])+", personal_data.is_card),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", personal_data.is_phone))):
        found += [(m.start(), k, m.end(), kind) for m in re.finditer(pattern, text) if valid(m[0])]
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


def test_patterns_equal_plain_matching():
    for text in TEXTS:
        assert personal_data.pattern_spans(text or "") == plain_spans(text or "")


def test_field_finds_credentials_and_leaves_the_rest(spark):
    known = [f"words before {t} and after" for t in TEXTS if t and len(t) < 100] * 4 + ["in 2024 we had 17 cats"] * 6
    docs = spark.createDataFrame(list(enumerate(TEXTS + known)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal_data.find(docs, personal_data.learn(docs)).collect()}
    assert found[0]["n_email"] == 3 and found[1]["n_ip"] == 2 and found[4]["n_card"] == 1 and found[5]["n_phone"] == 1
    assert found[2]["spans"] == found[3]["spans"] == ""
    assert found[7]["spans"].startswith("credential:4:") and "credential" in found[8]["spans"]
    assert all(not found[k]["spans"] for k in found if k >= len(TEXTS) and "cats" in (TEXTS + known)[k])
    assert personal_data.find(docs.where("false"), personal_data.train([])).count() == 0


def test_credentials_without_digits_are_found_anywhere():
    # Invented passwords among invented text.
    texts = [f"some words {k} then password = {w} and more" for k, w in enumerate(["HorseBatteryStaple", "qwertyuiopas"] * 20)]
    plain = ["It was late and the old house stood empty, so nobody went in.", "in 2024 we had 17 cats"] * 30
    model = personal_data.train([*texts, *plain])
    far = "nothing to see here " * 50
    text = far + "my password = CorrectHorseBattery " + far
    found = personal_data.credential_spans(text, model, [])
    assert [text[a:b] for a, b, _ in found] == ["password = CorrectHorseBattery"]
    for text in [*texts[:4], text, *plain[:2], *(t for t in TEXTS if t and len(t) < 100)]:
        words, spans = personal_data.words_of(text), personal_data.pattern_spans(text)
        scores = personal_data._scores(personal_data.segment_features(text, words, spans), model[0])
        every = [(first, last) for first, last, label in personal_data.best_cut(scores, model[1]) if label == 5]
        whole = [personal_data.core(text, words[first][0], words[last][1]) for first, last in every]
        whole = [(a, b) for a, b in whole if not any(x < b and y > a for x, y, _ in spans)]
        for decided in {False, personal_data.plain_words_decided(model)}:
            assert [(a, b) for a, b, _ in personal_data.credential_spans(text, model, spans, decided)] == whole


def test_best_cut_equals_all_cuts():
    rng = np.random.default_rng(1)
    scores = personal_data._scores(rng.normal(size=(5, 4, 3)), rng.normal(size=(3, 3)))
    follow = rng.normal(size=(3, 3))

    def cuts(k):
        if k == 0:
            yield 0.0, []
        for length in range(min(4, k)):
            for label in range(3):
                for total, before in cuts(k - length - 1):
                    pair = follow[before[-1][2], label] if before else 0
                    yield total + pair + scores[k - 1, length, label], before + [(k - 1 - length, k - 1, label)]

    every = list(cuts(5))
    assert personal_data.best_cut(scores, follow) == max(every)[1]
    segments, _ = personal_data._expected(scores, follow)
    weight = np.exp([total for total, _ in every])
    single = sum(w for w, (_, cut) in zip(weight, every) if (0, 0, 0) in cut) / weight.sum()
    assert np.isclose(segments[0, 0, 0], single)


def test_highest_products_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(k, [float(x) for x in rng.integers(-99, 99, 6)]) for k in range(700)]
    rows += [(700 + k, rows[3][1]) for k in range(300)] + [(50, rows[9][1]), (None, rows[50][1]), (1000, [5.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = vector_search.highest_products(vectors, F.col("vec_id") % 50 == 0).collect()
    matrix = np.array([(v + [0.0] * 6)[:6] for _, v in rows])
    ids = np.array([2**63 - 1 if i is None else i for i, _ in rows])
    wanted = []
    for q, (query_id, _) in enumerate(rows):
        if query_id is not None and query_id % 50 == 0:
            scores = matrix @ matrix[q]
            best = [k for k in np.lexsort((ids, -scores)) if k != q][:5]
            wanted += [(query_id, r + 1, rows[k][0], int(scores[k])) for r, k in enumerate(best)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, wanted))
    assert vector_search.highest_products(vectors.where("false"), F.lit(True)).count() == 0


def test_unusable_vectors(spark):
    rows = [([1.0, None],), (None,), ([float("nan")],), ([float("inf")],), ([0.5, -0.001],)]
    own = spark.createDataFrame(rows, "v array<float>")
    assert own.where(vector_search.usable(F.col("v"))).select(vector_search.whole_numbers(F.col("v"))).first()[0] == [128, -1]


RULES = [url_filter.Rule("com", "/", False), url_filter.Rule("shop.com", "/ads/", True)]


def test_rules_and_learned_templates(spark):
    urls = ["http://A.Shop.com/ads/1?x", "http://shop.com/ads", "https://x.com", "no url", None, "http://b.org/p?q#r", "://h.com/z"]
    urls += [f"http://shop.com/ads/{k}" for k in range(30)] + [f"http://shop.com/ok/{k}" for k in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r for r in url_filter.verdicts(pages, RULES).collect()}
    assert len(found) == len(urls)
    assert (found[0]["host"], found[0]["path"], found[0]["rule"], found[0]["verdict"]) == ("a.shop.com", "/ads/1", "shop.com/ads/", "block")
    assert found[1]["rule"] == "com/" and found[2]["rule"] is None and found[6]["rule"] == "com/"
    assert all((found[k]["host"], found[k]["path"], found[k]["verdict"]) == ("", "", "allow") for k in (3, 4))
    assert found[10]["template"] == "/ads/*" and found[50]["template"] == "/ok/*"
    labelled = spark.createDataFrame(
        [("h", f"/bad/{k}", True) for k in range(20)] + [("h", f"/bad/x{k}", None) for k in range(5)]
        + [("h", f"/good/{k}", False) for k in range(20)], "host string, path string, blocked boolean")
    assert {r["template"] for r in url_filter.with_templates(labelled).collect()} == {"/bad/*", "/good/*"}
    assert url_filter.verdicts(pages.where("false"), RULES).count() == 0


def test_a_section_is_judged_alone_at_every_size(spark):
    urls = [f"http://h.net/{part}/{k}" for part in ("es", "fr") for k in range(40)] + ["http://h.net/de/1"]
    rules = [url_filter.Rule("net", f"/{part}/", True) for part in ("es", "fr")]
    for more in (0, 8, 9, 30):
        own = urls + [f"http://h.net/de/{k}.html" for k in range(more)]
        found = url_filter.verdicts(spark.createDataFrame(list(enumerate(own)), "page_id long, url string"), rules)
        assert {(r["path"][:4], r["verdict"]) for r in found.collect()} == {("/es/", "block"), ("/fr/", "block"), ("/de/", "allow")}


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="<p>no</p>"</script></head><body>
<nav><ul><li><a href=/a>Menu</a></li>{more}</ul></nav><div class="cookie-notice">Accept</div>
<article><h1>Head &amp; tail</h1><p>First <b>bo</b>ld&nbsp;text<br>next<p>Second{extra}</article>
<div id=comments><p>A reader</p></div><footer>&copy; us</footer></body></html>"""


def test_main_text(spark):
    rows = [(k, f"http://h{k % 2}.org/{k}", PAGE.format(more="<li><a>x</a></li>" * k, extra="<p>more" * (k % 3)))
            for k in range(6)]
    rows += [(6, None, None), (7, "http://h0.org", ""), (8, "http://plain.org", "<body><div>Just <i>this</i></div><p><a>link</a></p><p>end <")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_text.main_text(pages).collect()}
    for k in range(6):
        assert found[k] == "Head & tail First bold text next Second" + " more" * (k % 3)
    assert found[6] == found[7] == "" and found[8].startswith("Just this")
    assert page_text.main_text(pages.where("false")).count() == 0


def page_texts(spark, pages):
    rows = [(k, url, page) for k, (url, page) in enumerate(pages)]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found)]


def test_text_that_a_host_repeats_is_template(spark):
    notice = '<div class="x7">Read <b>our</b> offers</div>'
    pages = [("http://a.org/", f"<article><h1>Title {k}</h1>{notice if k % 3 else ''}<p>Story {k}<p>All rights</article>")
             for k in range(12)]
    pages += [("http://b.org/", f"<article>{notice}<p>Same</article>")] * 6 + [("http://c.org/", f"<p>One{notice}")]
    found = page_texts(spark, pages)
    assert found[:12] == [f"Title {k} Story {k}" for k in range(12)]
    assert found[12:] == ["Read our offers Same"] * 6 + ["One Read our offers"]


def test_template_is_told_from_two_pages_on(spark):
    notice = '<div class="x7">Read our offers</div>'
    for n in (1, 2, 4, 5, 70, 140):  # also more pages than are aligned at once
        pages = [("http://a.org/", f"<article><h1>Title {k}</h1><p>Story {k}{notice}<h2>Part {k}</h2><p>More {k}{notice}</article>")
                 for k in range(n)]
        wanted = [f"Title {k} Story {k} Part {k} More {k}" for k in range(n)]
        assert page_texts(spark, pages) == (wanted if n > 1 else ["Title 0 Story 0 Read our offers Part 0 More 0 Read our offers"])
    quote = "A paragraph of many words that two articles of a host quote is no template. " * 3
    pages = [("http://a.org/", f"<article><p>{quote}<p>{f'Own words {k} ' * 20}</article>") for k in range(2)]
    assert page_texts(spark, pages) == [f"{quote}{f'Own words {k} ' * 20}".strip() for k in range(2)]


def test_alignment_keeps_order_and_folds_repeats():
    for seed in range(50):
        rng = np.random.default_rng(seed)
        places = rng.permutation(9).tolist()
        longest = max(len(some) for size in range(1, 10) for some in combinations(places, size) if list(some) == sorted(some))
        found = [places[k] for k in page_text.rising(places)]
        assert found == sorted(found) and len(found) == longest
    head, text, end = (page_text.Item(slot, slot * 10, 1, 2) for slot in (1, 2, 3))
    one = [head._replace(pages=1, block=k) for k in (5, 6)]
    assert page_text.joined([head, end], [head, text, end]) == [head._replace(pages=4), text, end._replace(pages=4)]
    found = page_text.resolved([*one, text._replace(pages=0), *one, text._replace(pages=0), end], {1: 2, 2: 2, 3: 2}, 2)
    assert [(item.slot, item.block) for item in found] == [(1, page_text.TEXT), (2, page_text.TEXT), (3, 30)]


def test_copies_of_an_article_keep_their_text(spark):
    story = "A long story that a host shows on several pages. " * 9
    pages = [("http://a.org/", f"<article><p>{story}<p>Seen {k} times</article>") for k in range(7)]
    assert page_texts(spark, pages) == [f"{story}Seen {k} times" for k in range(7)]


def test_each_page_has_its_own_main_slots(spark):
    pages = ["<article><p>In an article</article><p>outside", "<div><p>Without one</div>",
             '<body class="has-sidebar"><p>Below a named body<div class="sidebar">Aside</div>',
             '<div class="page with-sidebar"><p>Below a named element around the page<div class="menu">Go</div></div>',
             "<form><div>A form around the page</div></form>"]
    wanted = ["In an article", "Without one", "Below a named body", "Below a named element around the page",
              "A form around the page"]
    assert page_texts(spark, [("http://a.org/", page) for page in pages]) == wanted
    assert page_texts(spark, [(None, page) for page in pages]) == wanted
