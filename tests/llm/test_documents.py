"""Filters, near-duplicates, passages and packing over small made-up documents."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlelake.llm import decontamination, jobs, line_dedup, packing, quality, simhash, toxicity
from candlelake.llm.components import components

WORDS = "amber birch cedar delta ember fjord grove heron islet jetty kelp larch mango north olive pearl quill".split()


def prose(seed: int, n: int) -> str:
    own = random.Random(seed)
    return " ".join(own.choice(WORDS) + own.choice(["", "s", "ing", "ed"]) for _ in range(n))


@pytest.fixture(scope="module")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return jobs.tokenizer()


def documents(spark, texts, ids=None):
    """Documents with a column whose name is also one of the operators' own."""
    rows = [(i, t, "x") for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string")


def test_word_wise_ids_equal_the_tokenizers(tokenizer):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own = packing.word_ids(**tokenizer)
    for text in ("", " ", "a  b", "a \n b ", "it's 12,5 é 漢字", "x\t\n\n y", "a   b\r\n", prose(1, 300), "a b c"):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_a_text_is_tokenized_at_once(tokenizer, monkeypatch):
    own = packing.word_ids(**tokenizer)
    inner, used = own.tokenizer, []

    class Counted:
        def __getattr__(self, name):
            used.append(name)
            return getattr(inner, name)

    monkeypatch.setattr(own, "tokenizer", Counted())
    own.encode(" ".join(f"rare{k}word" for k in range(200)))
    assert len(used) == 1


def test_packing_places_every_token_once(spark, tokenizer):
    texts = [prose(k, k * 7 % 900) for k in range(60)] + [None, "", prose(99, 6000), prose(5, 35), prose(5, 35)]
    pieces = packing.tokenize(documents(spark, texts), **tokenizer, most=512)
    rows = packing.pack(pieces, most=512).collect()
    own = packing.word_ids(**tokenizer)
    by_doc = {}
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"]
        by_doc.setdefault(r["doc_id"], []).append(r)
    for doc_id, text in enumerate(texts):
        parts = sorted(by_doc[doc_id], key=lambda r: r["piece"])
        assert b"".join(r["ids"] for r in parts) == own.encode(text or "") + bytes(4)
        assert [r["length"] for r in parts[1:]] == [512] * (len(parts) - 1)
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 512
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 512) + 1
    assert packing.pack(pieces.where("false")).count() == 0


def test_exchanges_empty_a_sequence():
    sizes = np.array([6, 5, 4, 3, 2])  # 6+4 and 5+3+2 fill two sequences of 10
    bins = packing.exchange(sizes, np.array([0, 1, 1, 0, 2]), 10)
    assert sorted(np.bincount(bins, sizes)[np.unique(bins)]) == [10, 10]
    rng = np.random.default_rng(3)
    sizes = rng.integers(100, 900, 80)
    bins = packing.exchange(sizes, np.arange(80), 1000)
    assert np.bincount(bins, sizes).max() <= 1000 and len(np.unique(bins)) <= len(np.unique(packing.best_fit(sizes, 1000))) + 3


def brute_groups(fps, most_bits):
    root = list(range(len(fps)))
    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= most_bits:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_near_duplicates_equal_brute_force(spark):
    base = prose(1, 400)
    texts = [base, base + " end", None, "", "Two words", "two  WORDS", *(prose(k, 30) for k in range(10, 30))]
    texts += [base.replace("amber", "Amber", k) + " " + WORDS[k] for k in range(12)] + [base]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    fps = [found[k]["fp"] & 2**64 - 1 for k in range(len(texts))]
    assert [found[k]["component_id"] for k in range(len(texts))] == brute_groups(fps, 3)
    kept = simhash.one_of_each_group(documents(spark, texts))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(brute_groups(fps, 3)))


def test_links_connect_dense_and_sparse_groups(spark):
    own = random.Random(7)
    fps = [own.getrandbits(64) for _ in range(40)]
    fps += [fps[0] ^ (1 << a) ^ (1 << b) for a in range(0, 60, 6) for b in range(a + 1, 64, 5)]
    fps = sorted(set(fps))
    signed = [(f - 2**64 if f >= 2**63 else f,) for f in fps]
    groups = components(simhash.links(spark.createDataFrame(signed, "fp long"))).collect()
    root = {r["node"] & 2**64 - 1: r["root"] & 2**64 - 1 for r in groups}
    wanted = brute_groups(fps, 3)
    for i in range(len(fps)):
        for j in range(i):
            assert (root.get(fps[i], fps[i]) == root.get(fps[j], fps[j])) == (wanted[i] == wanted[j])


def test_repeated_ids_and_rows(spark):
    docs = documents(spark, [prose(1, 50), prose(2, 50), prose(1, 50), prose(1, 50)], ids=[5, 5, 5, None])
    assert sorted(r["text"] for r in simhash.one_of_each_group(docs).collect()) == sorted([prose(1, 50), prose(2, 50)])
    assert simhash.one_of_each_group(docs.where("false")).count() == 0


def test_only_the_earliest_keeps_a_repeated_passage(spark):
    passage = "\n".join(prose(k, 20) for k in range(100, 104))
    short = prose(300, 12)
    texts = [f"{prose(1, 30)}\n{passage}\n{short}", f"{short}\n{prose(2, 30)}", f"{passage}\n{prose(3, 30)}",
             f"{prose(4, 30)}\n\n{passage}\n\n{prose(5, 10)}", passage, None, ""]
    docs = documents(spark, texts).withColumn("n_chars", F.length("text"))
    found = {r["doc_id"]: r for r in line_dedup.without_repeated_passages(docs).collect()}
    assert [found[k]["text"] for k in (0, 1, 5, 6)] == [texts[k] for k in (0, 1, 5, 6)]
    assert found[2]["text"] == prose(3, 30) and found[2]["n_chars"] == len(prose(3, 30))
    assert found[3]["text"].split() == (prose(4, 30) + " " + prose(5, 10)).split()
    assert found[4]["text"] == ""
    assert line_dedup.without_repeated_passages(docs.where("false")).columns == docs.columns


def left_of(spark, texts):
    found = line_dedup.without_repeated_passages(documents(spark, texts)).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["doc_id"])]


def test_passages_of_lines_that_other_documents_hold_first(spark):
    lines = [prose(k, 20) for k in range(400, 408)]
    one, two = "\n".join(lines[:4]), "\n".join(lines[4:])
    texts = ["\n".join(lines[:2]), "\n".join(lines[2:4]), one, one, f"{two}\n{one}", f"{one}\n{two}"]
    assert left_of(spark, texts) == [*texts[:3], "", two, ""]


def test_passages_inside_lines(spark):
    passage = prose(500, 50)
    texts = [f"Start {passage} end", f"Other {passage}\nwords", f"Broken\n{passage.replace(' ', chr(10), 9)} anew",
             f"Short {passage.rsplit(' ', 1)[0]} stays", " ".join(["same"] * 70), " ".join(["same"] * 90) + " but"]
    assert left_of(spark, texts) == [texts[0], "Other\nwords", "Broken\nanew", texts[3], texts[4], "but"]


@pytest.mark.parametrize("segment_words", [7, 1024])
def test_deletions_equal_comparing_all_runs(spark, monkeypatch, segment_words):
    """Only words of repeated passages go, and none is left, whatever was moved, repeated or held by several documents."""
    monkeypatch.setattr(line_dedup, "SEGMENT_WORDS", segment_words)
    own, n = random.Random(11), 6
    parts = [prose(k, own.randrange(3, 12)) for k in range(30)] + ["a b a b a b a", "a a a a a a a a"]
    texts = [own.choice(["\n", " ", "  "]).join(own.choices(parts, k=own.randrange(1, 7))) for _ in range(120)]
    texts += ["", None, texts[3], texts[3] + " end"]
    found = {r["doc"]["id"]: r["gone"] for r in line_dedup.repeated_words(documents(spark, texts), n).collect()}
    left = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_passages(documents(spark, texts), n).collect()}
    earlier = set()
    for k, text in enumerate(texts):
        words = (text or "").split()
        mine = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
        gone = {i for r in found.get(k, []) for i in range(r["first"], min(r["last"], len(words)))}
        repeated = {i + j for i, run in enumerate(mine) if run in earlier for j in range(n)}
        assert gone <= repeated and (left[k] or "").split() == [w for i, w in enumerate(words) if i not in gone]
        assert not any(run in earlier and gone.isdisjoint(range(i, i + n)) for i, run in enumerate(mine)), k
        earlier.update(mine)


def test_word_hashes_do_not_depend_on_place_or_chunks(monkeypatch):
    texts = ["one two  three", "", "two\tone", " é漢 two", "x" * 50 + " two"]
    data = "".join(texts).encode()
    bounds = np.cumsum([0] + [len(t.encode()) for t in texts])
    words, ends = line_dedup.hashed_words(np.frombuffer(data, np.uint8), bounds)
    names = [w for t in texts for w in t.split()]
    assert ends.tolist() == np.cumsum([0] + [len(t.split()) for t in texts]).tolist()
    assert len(set(zip(names, words.tolist()))) == len(set(names)) == len(set(words.tolist()))
    monkeypatch.setattr(line_dedup, "CHUNK", 16)
    assert line_dedup.hashed_words(np.frombuffer(data, np.uint8), bounds)[0].tolist() == words.tolist()


def test_blocks_are_aligned_in_order():
    one, two, three = (np.arange(k, k + 60, dtype=np.uint32) for k in (0, 100, 200))
    later, earlier = np.r_[one, 7000, two, three], np.r_[three, one, 8000, 8001, two]
    later, earlier, first, none = (line_dedup.runs(words, 25) for words in (later, earlier, later[:49], one[:0]))
    assert line_dedup.common_blocks(later, earlier, 50) == [(0, 60), (61, 121)]
    assert line_dedup.common_blocks(later, first, 50) == line_dedup.common_blocks(none, later, 50) == []


def test_leaks_equal_exact_containment(spark):
    items = [(k, prose(500 + k, 12 + 9 * k)) for k in range(8)] + [(8, None), (9, "three short words"), (9, "Three, short words!")]
    texts = [prose(k, 3000) for k in range(4)]
    texts += [f"{prose(k, 900)} {items[k][1].upper()} {prose(k + 50, 900)}" for k in range(8)]
    texts += [" ".join(items[7][1].split()[:30]), "three short words", None, ""]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contained_items(documents(spark, texts), bench).collect()}
    wanted = set()
    for d, text in enumerate(texts):
        own = decontamination.shingles(decontamination.words_of(text))
        for i, item in items:
            parts = decontamination.shingles(decontamination.words_of(item))
            if parts and len(parts & own) >= 0.8 * len(parts):
                wanted.add((d, i))
    assert found == wanted and {(4 + k, k) for k in range(8)} <= found
    clean = decontamination.without_items(documents(spark, texts), bench)
    assert {r["doc_id"] for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in wanted}
    assert decontamination.contained_items(documents(spark, texts), bench.where("false")).count() == 0


def test_lexicon_tells_held_out_documents_apart(spark):
    # Made-up insults: invented stems with changing endings.
    own = random.Random(4)
    texts, labels = [], []
    for k in range(600):
        text, toxic = prose(k, own.randrange(5, 80)), k % 4 == 0
        if toxic:
            text += " " + own.choice(["zorbling", "zorbed", "Z0rbs", "vlurpy", "vlurps"]) + " " + prose(k + 1, 3)
        texts.append(text)
        labels.append((k, int(toxic)))
    docs = documents(spark, texts + [None])
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    lexicon = toxicity.learn(docs, known.where("doc_id % 5 > 0"))
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", toxicity.score(F.col("text"), lexicon).alias("s")).collect()}
    assert all((scores[k] >= 0.5) == bool(toxic) for k, toxic in labels) and scores[600] < 0.5
    empty = toxicity.learn(docs, known.where("false"))
    assert docs.where(toxicity.score(F.col("text"), empty) > 0.5).count() == 0


def test_folding():
    assert toxicity.fold("Idіоt 1D10T, ÉTÉ​!") == " idiot idiot ete "
    assert toxicity.fold(None) == toxicity.fold("") == "  "


def test_perplexity_model_is_a_distribution_and_finds_junk(spark):
    texts = [prose(k, 120) for k in range(80)] + ["#@! %%% 99 ~~ " * 20, "QZXJ VVKQ " * 30, None, ""]
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en"))
    trusted = docs.where("doc_id < 70").select("doc_id")
    model = quality.train(docs.join(trusted, "doc_id"))
    seen, contexts = model[0][0].select("gram"), model[-1][1].select("context")
    others = quality.CHARACTERS - seen.count()  # all as likely as any one of them
    endings = seen.withColumn("n", F.lit(1)).union(spark.createDataFrame([("\u0416", others)], "gram string, n int"))
    every = contexts.union(spark.createDataFrame([("\u0416zz",)], "context string")).crossJoin(endings).select(
        "context", "n", F.concat("context", "gram").alias("gram"))
    sums = every.join(quality.likelihoods(every, model), "gram").groupBy("context").agg(F.sum(F.col("n") * F.col("p"))).collect()
    assert len(sums) == contexts.count() + 1 and np.allclose([total for _, total in sums], 1, atol=1e-3)
    found = {r["doc_id"]: r for r in quality.judged(docs, trusted).collect()}
    assert sum(found[k]["passes"] for k in range(70, 80)) >= 8
    assert not any(found[k]["passes"] for k in range(80, 84)) and found[82]["perplexity"] is None
    assert quality.judged(docs.where("false"), trusted).count() == 0


def test_shuffled_letters_of_any_script_are_less_likely(spark):
    words = "берёза кедр роща остров берег ветер голос дорога камень север".split()  # made-up sentences
    own = random.Random(5)
    texts = [" ".join(own.choices(words, k=100)) for _ in range(40)]
    texts += ["".join(own.sample(text, len(text))) for text in texts[30:]]
    docs = documents(spark, texts, [2**60 + k for k in range(50)]).withColumn("lang", F.lit("ru"))
    found = quality.judged(docs, docs.where(F.col("doc_id") < 2**60 + 30).select("doc_id")).collect()
    assert len(found) == 50
    scores = {r["doc_id"] - 2**60: r["perplexity"] for r in found}
    assert min(scores[k] for k in range(40, 50)) > 3 * max(scores[k] for k in range(40))
