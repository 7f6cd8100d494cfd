"""The text operators on small invented rows, odd ones included, against plain Python."""

from __future__ import annotations

import hashlib
import re
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortscope.llm import (contamination, html_text, languages, near_duplicates, passages, personal_data, quality,
                             toxicity, url_rules)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> str:
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


# Invented texts: null, blank, short, long, copies, repeated rows and ids.
TEXTS = [(0, None), (1, ""), (2, " \n\t"), (3, "one two"), (4, "one two"), (5, words(5, 300)), (6, words(5, 300)),
         (7, words(5, 299) + " other"), (8, words(8, 30) + "\n" + words(5, 40)), (8, words(8, 30) + "\n" + words(5, 40)),
         (9, words(9, 20_000)), (None, words(10, 50)), (11, "a b c d e " * 40), (12, "Ünï 漢字 " + words(12, 60))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in TEXTS], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_quality_counts_and_rows(docs, none):
    got = quality.judged(docs).collect()
    assert len(got) == len(TEXTS)
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[11]["n_repeat_words"] == 200 and by_id[11]["base_failed"] and not by_id[11]["kept"]
    assert by_id[0]["n_words"] == 0 and by_id[9]["n_words"] == 20_000 and by_id[9]["kept"]
    assert quality.judged(none).count() == 0


def test_quality_rejects_outliers_of_a_group(spark):
    rows = [(i, words(i, 200), "en", "s", 0) for i in range(120)] + [(500, " ".join(f"w{i}###" for i in range(200)), "en", "s", 0)]
    got = {r["doc_id"]: r["kept"] for r in quality.judged(spark.createDataFrame(rows, DOCS)).collect()}
    assert not got.pop(500) and all(got.values())


def test_quality_measures_a_group_by_its_own_spread(spark):
    # Made up: texts of one source are free of symbols, those of another have 0 to 29 of them; both get the same text.
    def text(symbols: int) -> str:
        return " ".join(f"word{i}" + "#" * (i < symbols) for i in range(60))

    rows = [(100 * s + i, text((i % 30) * s), "en", f"source{s}", 0) for s in (0, 1) for i in range(90)]
    rows += [(1000 + s, text(25), "en", f"source{s}", 0) for s in (0, 1)]
    got = {r["doc_id"]: r["kept"] for r in quality.judged(spark.createDataFrame(rows, DOCS)).collect()}
    assert not got.pop(1000) and got[1001]


def test_quality_keeps_texts_without_a_source_apart(spark):
    # Made up: 60 texts without a source, 60 of a large source, and 60 from sources with one text each.
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(i, text, "en", None if i < 60 else "large" if i < 120 else f"small{i}", 0) for i in range(180)]
    groups = {r["doc_id"]: r["group"] for r in quality.judged(spark.createDataFrame(rows, DOCS)).collect()}
    assert len({groups[0], groups[60], groups[120]}) == 3 and groups[120] == groups[179]


def test_quality_judges_the_few_good_texts_of_a_poor_source(spark):
    # Invented: most texts of one source are too short; its others and those of a small source are judged together.
    rows = [(i, "too short", "en", "poor", 0) for i in range(60)] + [(100 + i, words(i, 200), "en", "poor" if i < 30 else "small", 0) for i in range(70)]
    rows += [(500, " ".join(f"w{i}###" for i in range(200)), "en", "poor", 0)]
    got = {r["doc_id"]: r["kept"] for r in quality.judged(spark.createDataFrame(rows, DOCS)).collect()}
    assert {i for i, kept in got.items() if kept} == set(range(100, 170))


def test_url_verdicts(spark):
    # Invented addresses.
    urls = ["http://A.example.net/en/1", "http://a.net", "https://x.org/fr/", None, "nothing", "http://deep.spam-farm.example.org/x",
            "http://good.example.org/y", "http://b.example.com/de/?q"]
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    listed = spark.createDataFrame([("spam-farm.example.org",), (None,), ("absent.example",)], "key string")
    for most in (10, 0):  # by filters, and by the join for long lists
        got = [(r["rule"], r["verdict"]) for r in url_rules.judged(pages, listed, most_keys=most).orderBy("page_id").collect()]
        assert got == [("example.net/en/", "allow"), (None, "allow"), ("org/fr/", "allow"), (None, "allow"), (None, "allow"),
                       (None, "block"), (None, "allow"), ("example.com/de/", "block")]


def test_cascade_is_exact(spark):
    universe = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    cascade = url_rules.Cascade(universe)
    assert len(cascade.levels) > 1
    assert universe.where(cascade.contains(F.col("key")) != F.col("listed")).count() == 0


def test_contamination_equals_brute_force(docs, none, spark):
    items = [(1, words(5, 300)[:400]), (2, "one TWO"), (3, None), (2, "one TWO"), (4, words(9, 12))]
    got = contamination.contamination(docs, spark.createDataFrame(items, "item_id int, text string"), most_broadcast=20).collect()
    windows = defaultdict(set)
    for i, t in items:
        w = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (t or "").lower())
        for s in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[s:s + 10])].add(str(i))
    expected = []
    for i, t in TEXTS:
        w = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        hit, of = set(), set()
        for n in {len(x) for x in windows}:
            for s in range(len(w) - n + 1):
                if found := windows.get(tuple(w[s:s + n])):
                    hit.update(range(s, s + n))
                    of |= found
        expected.append((str(i), len(w), len(hit), len(of), hashlib.sha256(",".join(sorted(of)).encode()).hexdigest()))
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"]) for r in got) == sorted(expected)
    assert contamination.contamination(none, spark.createDataFrame([], "item_id int, text string")).count() == 0


def test_repeated_passages_equal_brute_force(docs, none):
    got = sorted((str(r["doc_id"]), r["n_words"], r["n_removed"], r["kept_text"]) for r in passages.without_repeated_passages(docs).collect())
    first, expected = {}, []
    rows = sorted(TEXTS, key=lambda x: 2**63 if x[0] is None else x[0])
    for i, t in rows:
        w, gone = (t or "").split(), set()
        order = 2**63 if i is None else i
        for s in range(len(w) - 12):
            if first.setdefault(tuple(w[s:s + 13]), order) < order:
                gone.update(range(s, s + 13))
        expected.append((str(i), len(w), len(gone), " ".join(x for at, x in enumerate(w) if at not in gone)))
    assert got == sorted(expected)
    assert passages.without_repeated_passages(none).count() == 0


def test_near_duplicates(docs, none):
    got = {(r["doc_id"], r["group_id"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {(i, {4: 3, 6: 5, 7: 5}.get(i, i)) for i, _ in TEXTS}
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(map(str, {i for i, _ in TEXTS} - {4, 6, 7}))
    assert near_duplicates.near_duplicates(none).count() == 0


def test_near_duplicates_equal_brute_force_however_cut(spark):
    # Invented copies of two texts: some near the original only, some near each other, some near none.
    rng, texts = np.random.default_rng(3), []
    for seed in (1, 2):
        for changes in (0, 1, 2, 3, 4, 4, 4, 5, 5, 5, 6, 6, 8, 12):
            some = words(seed, 200).split()
            for at in rng.integers(0, 200, changes):
                some[at] = f"x{rng.integers(10**9)}"
            texts.append(" ".join(some))

    def bag(text):
        w = text.split()
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}

    bags, group = [bag(t) for t in texts], list(range(len(texts)))
    for _ in texts:  # all shingles are equally rare and occur once, so plain Jaccard similarity is the weighted one
        for i, a in enumerate(bags):
            for j, b in enumerate(bags):
                if len(a & b) >= 0.8 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "node int, text string")
    rare = near_duplicates.Frequencies(10**6, np.zeros(0, np.uint64), np.zeros(0))
    nodes = near_duplicates.signatures(docs.withColumn("node", F.encode(F.lpad("node", 3, "0"), "utf-8")), rare)
    known = docs.select(F.encode(F.lpad("node", 3, "0"), "utf-8").alias("node"), "text", F.lit(b"h").alias("hood")).join(nodes, "node")
    for block_bytes in (1 << 20, 5000):  # in one task, and by pairs of blocks
        roots = near_duplicates.components(near_duplicates.links(known, rare, block_bytes)).collect()
        got = {int(r["node"]): int(r["root"]) for r in roots}
        assert [got.get(i, i) for i in range(len(texts))] == group
    assert 2 < len(set(group)) < len(texts)


@pytest.mark.parametrize("own_words", [0, 1])
def test_near_duplicates_in_a_large_group(spark, own_words):
    # Invented: a third of all rows are copies of one text, exact or with a word of their own each; another is four words away from them.
    def changed(places, name):
        some = words(1, 200).split()
        for at in places:
            some[at] = f"{name}x{at}"
        return " ".join(some)

    texts = [changed([20][:own_words], f"n{i}") for i in range(30)] + [changed([40, 80, 140, 180][own_words:], "far")]
    texts += [words(100 + i, 200) for i in range(60)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["group_id"] for r in got} == {i: 0 if i <= 30 else i for i in range(len(texts))}


def test_personal_data(spark, none):
    # Invented contact data; the card is a test number.
    text = "é a.b@mail.example.com, 10.0.0.256 or 10.0.0.1; card 4111 1111 1111 1111. Call +1 (499) 555-6503 now"
    rows = spark.createDataFrame([(1, text, "x", "y", 0), (2, None, None, None, None), (3, "1" * 50_000, "x", "y", 0)], DOCS)
    got = {r["doc_id"]: r["text"] for r in personal_data.masked(rows).collect()}
    assert got[1] == "é <email>, 10.0.0.256 or <ip>; card <card>. Call <phone> now" and got[2] is None
    assert personal_data.masked(none).count() == 0


def test_languages_of_mixed_text(spark, none):
    # Invented sentences in two languages and two scripts.
    samples = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog went to the house", "en"), ("der Hund und die Katze im Haus", "de"),
                                                           ("кошка и собака дома", "ru")] * 5)]
    model = languages.fit(spark.createDataFrame(samples, "doc_id long, text string, lang string"))
    asked = [(1, "the dog and the cat the house кошка и собака дома и собака"), (2, "der Hund im Haus"), (3, "123 !"), (4, None)]
    got = {r["doc_id"]: r for r in languages.labelled(spark.createDataFrame(asked, "doc_id long, text string"), model, penalty=4.0).collect()}
    assert got[1]["spans"] == ["en:0", "ru:7"] and got[2]["lang_pred"] == "de"
    assert got[3]["lang_pred"] == got[4]["lang_pred"] == "und"
    assert languages.labelled(none, languages.fit(none)).count() == 0


def test_toxicity_locates_the_sentence(spark, none):
    # Invented labels: a text is toxic if one sentence has the word "grobian".
    rows = [(i, f"{words(i, 8)}. {words(i + 900, 5)} {'grobian' if i % 4 == 0 else 'friend'} here. {words(i + 500, 8)}.".replace("w", "q").translate(
        str.maketrans("0123456789", "abcdefghij")), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled.drop("toxic"), labelled.drop("text"))
    asked = spark.createDataFrame([(1, "All is well. You grobian you. Good day."), (2, "All is well."), (3, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in toxicity.scored(asked, model).collect()}
    assert got[1]["score"] > 0.5 and got[1]["sentence"] == 1 and got[2]["score"] < 0.5 and got[3]["score"] == 0
    assert toxicity.scored(none, toxicity.fit(none, none.withColumn("toxic", F.lit(1)))).count() == 0


def test_main_text_of_pages(spark):
    # Invented pages.
    body = "<nav><a href=x>Home</a></nav><article><h1>Title &amp; more</h1><p>Some  <b>bold</b>\n words, and others.</p></article><footer>Imprint</footer>"
    pages = spark.createDataFrame([(i, "u", f"<html><body>{body}</body></html>") for i in range(20)] + [(30, None, None), (31, "u", "")],
                                  "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.main_texts(pages, html_text.fit(pages)).collect()}
    assert got[3] == "Title & more\nSome bold words, and others." and got[30] == got[31] == ""


def test_pipeline_stages_keep_the_columns(spark, docs, scratch):
    spark.createDataFrame([(1, words(8, 30))], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    # Names that the operators use for columns of their own.
    docs = docs.selectExpr("*", "1 as id", "'x' as row_key", "2 as of", "'y' as node_of_text", "3 as node", "4 as kept")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == columns
    assert {r["doc_id"] for r in docs.collect()} == {5, 9, 12, None}


def test_contamination_takes_time_in_proportion_to_a_text(spark):
    # Invented: the same passage at the end of texts of 40,000 and 640,000 words.
    passage = " ".join(f"p{i}" for i in range(12))
    items = spark.createDataFrame([("a", passage), ("b", "w1 w2 w3")], "item_id string, text string")
    seconds = []
    for n in (40_000, 640_000):
        docs = spark.createDataFrame([(1, f"{words(n, n)} {passage}")], "doc_id long, text string")
        start = time.perf_counter()
        row = contamination.contamination(docs, items).first()
        seconds.append(time.perf_counter() - start)
        assert row["n_words"] == n + 12 and row["n_hit"] >= 12
    assert seconds[1] < 40 * max(seconds[0], 1)
