"""Each operator against a plain Python version on small invented texts."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ebanista.llm import (
    decontamination, html_extraction, mixing, near_dedup, quality_classifier, quality_rules, substring_dedup,
    suffix_dedup, token_counts, url_filters)

DOCS = "doc_id long, text string, source string, n int, spans string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented documents: shared passages, copies, a periodic text, nulls and a repeated row."""
    rng = random.Random(5)

    def prose(n):
        return " ".join(rng.choice(["alpha", "béta", "gamma", "delta", "x", "y"]) + str(rng.randint(0, 40))
                        for _ in range(n))

    shared, long = prose(70), prose(400)
    texts = [prose(90) + "\n" + shared + " " + prose(30), shared, prose(5) + " " + shared + "\n\n" + prose(80), None, "",
             "one", long, long, long.replace(long.split()[200], "other", 1), "na " * 300, prose(60), "  \n\t ", prose(2000)]
    out = [(i, t, ("a", "b", None)[i % 3], i, "kept") for i, t in enumerate(texts)]
    return out + [out[0], (None, shared, "a", 0, "kept")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_passages_of_earlier_documents_go(docs, rows):
    first = {}
    for d, t, *_ in rows:
        w = words(t)
        for i in range(len(w) - 19):
            if d is not None:
                first[tuple(w[i:i + 20])] = min(d, first.get(tuple(w[i:i + 20]), d))
    expected = Counter()
    for d, t, *_ in rows:
        w = words(t)
        gone = {j for i in range(len(w) - 19) if d is not None and first[tuple(w[i:i + 20])] < d
                for j in range(i, i + 20)}
        expected[d, len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)] += 1
    found = substring_dedup.remove_repeated_passages(docs.drop("spans"), 20, 8).collect()
    assert Counter((r.doc_id, r.n_removed, " ".join(words(r.text))) for r in found) == expected


def test_all_repeated_bytes_go(docs, rows):
    seen = Counter()
    for d, t, *_ in rows:
        b = (t or "").encode()
        seen.update(b[i:i + 60] for i in range(len(b) - 59) if d is not None)
    expected = Counter()
    for d, t, *_ in rows:
        b = (t or "").encode()
        gone = {j for i in range(len(b) - 59) if d is not None and seen[b[i:i + 60]] > 1 for j in range(i, i + 60)}
        expected[d, bytes(x for j, x in enumerate(b) if j not in gone)] += 1
    found = suffix_dedup.remove_repeated_bytes(docs, 60, 25).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in found) == expected


def test_leaks_are_exact(spark, docs, rows):
    items = [(1, " ".join(words(rows[1][1])[5:40]).replace("alpha", "ALPHA")), (2, "ONE"), (3, None), (4, "never seen here")]
    found = {r.doc_id: r for r in decontamination.find_leaks(
        docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert set(found) == {0, 1, 2, 5, None}
    assert sorted(found[1].hits) == list(range(5, 40)) and list(found[5]["items"]) == [2]


def test_items_of_every_length_are_found(spark):
    # Made up for the test.
    rng = random.Random(11)
    texts = [" ".join(rng.choice("abcdef") for _ in range(rng.randint(0, 60))) for _ in range(60)] + [None, "A b\nC"]
    items = ["", None, "a", "B c", "a b c", "f e d c b", " ".join("abcdefabc"), " ".join("abcdefabcd")] + [
        " ".join(texts[k].split()[3:20]).upper() for k in (1, 5, 9)]
    expected = {}
    for d, text in enumerate(texts):
        w, hits, found = (text or "").lower().split(), set(), set()
        for k, item in enumerate(items):
            v = (item or "").lower().split()
            n = min(10, len(v))
            for i in range(len(w) - n + 1) if n else ():
                if any(w[i:i + n] == v[j:j + n] for j in range(len(v) - n + 1)):
                    hits.update(range(i, i + n))
                    found.add(k)
        if hits:
            expected[d] = hits, found
    rows = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)) + [(1, texts[1])], "doc_id long, text string"),
                                      spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert len(rows) == len(expected) and {r.doc_id: (set(r.hits), set(r["items"])) for r in rows} == expected


def test_near_duplicates_share_a_class(docs):
    classes = {(r.doc_id): r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert classes[6] == classes[7] == classes[8] == 6
    assert all(classes[d] == d for d in (0, 1, 3, 4, 5, 9, 10, 12))
    kept = Counter(r.doc_id for r in near_dedup.drop_near_duplicates(docs).collect())
    assert kept[6] == kept[0] == kept[None] == 1 and not kept[7] and not kept[8]


def test_copies_alike_only_to_their_original_join_it(spark):
    # Made up for the test: 200 copies with 8 words changed each, in places of their own.
    rng = random.Random(3)
    original = [f"w{i}" for i in range(500)]
    texts = [original]
    for k in range(200):
        changed = {50 * i + rng.randint(10, 40): f"x{k}-{i}" for i in range(1, 9)}
        texts.append([changed.get(i, w) for i, w in enumerate(original)])

    def alike(a, b):
        a, b = ({tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in (a, b))
        return len(a & b) / len(a | b)

    assert min(alike(original, t) for t in texts) > 0.83
    assert sum(alike(a, b) >= 0.8 for a in texts[1:] for b in texts[1:] if a is not b) < 200
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.class_id for r in near_dedup.near_duplicates(docs).collect()} == {0}


def test_close_copies_are_not_linked_in_every_band(spark):
    # Made up for the test: copies of one text that each have one word of their own.
    text = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join([*text[:i], f"own{i}", *text[i + 1:]])) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("version", F.xxhash64("text"))
    copies = docs.select("version", F.col("doc_id").alias("text_id"))
    links = near_dedup.similar_texts(docs, copies, 0.8)
    assert {r.class_id for r in near_dedup.connect(links).collect()} == {0}
    assert links.count() < 2 * len(rows)


def test_mix_meets_its_targets(spark, docs):
    sized = docs.withColumn("size", docs.n + 1)
    schedules = spark.createDataFrame(
        [("a", [(0.0, 4.0), (1.0, 0.0)]), ("b", [(0.0, 1.0), (1.0, 1.0)]), (None, [(0.0, 0.0), (1.0, 2.0)])],
        "source string, knots array<struct<at:double,weight:double>>")
    taken, target = defaultdict(int), {}
    for r in mixing.mix_sources(sized, schedules).collect():
        assert r.taken <= 2 * r["size"] and r.positions == sorted(r.positions)
        assert all(0 <= p <= 1 for p in r.positions)
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target) and len(target) == 3


def test_rule_counts(spark, docs, rows):
    labels = spark.createDataFrame([(10, 1, 0), (12, 1, 0), (9, 0, None)], "doc_id long, quality int, toxic int")
    expected = Counter()
    for d, t, *_ in rows:
        w = words(t)
        runs = Counter(zip(w, w[1:], w[2:]))
        again = {j for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        expected[d, len(w), len(again), len(w) < 50 or 2 * len(again) > len(w)] += 1
    found = quality_rules.judge(docs, labels).collect()
    assert Counter((r.doc_id, r.n_words, r.n_repeat_words, r.base_failed) for r in found) == expected


def test_classifier_agrees_with_labels_it_did_not_see(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    texts, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality_classifier.classify(texts, labels.where("doc_id % 2 = 0"))
    held = judged.join(labels.where("doc_id % 2 = 1").selectExpr(
        "doc_id", "quality", "toxic as bad"), "doc_id").selectExpr("kept", "junk > 0 as junk", "quality", "bad").collect()
    good = [r.kept for r in held if r.quality == 1 and r.bad == 0]
    junk = [r.junk for r in held if r.quality == 0]
    assert sum(good) >= 0.98 * len(good) and sum(junk) >= 0.8 * len(junk)


def test_token_counts_equal_the_tokenizer():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counter = token_counts.Counter(token_counts.read_pieces(path))
    model, rng = sentencepiece.SentencePieceProcessor(model_file=path), random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "é", "世", "🎉", "ing", "tion", "<s>", "▁", "12", "er", "."]
    for _ in range(500):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))
        assert counter.count(text) == len(model.encode(text))


def test_main_text_of_a_page():
    # Made up for the test.
    page = ("<title>t</title><header><h1>Site</h1></header><article><h1>Big &amp; bold</h1><p>One <b>tw</b>o.<p>Three"
            "<div class='ad'>Buy</div><form>Mail</form></article><div id=comments><p>I disagree</p></div><footer>c</footer>")
    scores = html_extraction.learn(*html_extraction.count_words([page]))
    for text in (page, page.replace("article", "div")):
        assert html_extraction.main_text(text, scores) == "Big & bold One two. Three"
    assert html_extraction.main_text(None, scores) == html_extraction.main_text("", {}) == ""


def test_names_do_not_set_aside_what_holds_the_main_text():
    # Made up for the test.
    page = ("<html class='no-ads'><body class='sidebar'><div class='widget'><article class='post comments-open'><p>One two"
            "<div class=ad>Buy</div><p>three.</article></div><div id=comments><article><p>I disagree</article></div>")
    scores = html_extraction.learn(*html_extraction.count_words([page]))
    assert html_extraction.main_text(page, scores) == "One two three."
    plain = "<body><div class='page has-sidebar'><p>One two three.</div><div class='sidebar'>Links</div>"
    assert html_extraction.main_text(plain, scores) == "One two three."


def test_captions_stay_in_the_main_text():
    # Made up for the test.
    page = ("<article><p>We make chairs by hand.<figure><img src=a><figcaption>A chair of oak.</figcaption></figure>"
            "<p>Each takes us two days.</article>")
    assert html_extraction.main_text(page, html_extraction.learn(*html_extraction.count_words([page]))) == (
        "We make chairs by hand. A chair of oak. Each takes us two days.")


def test_urls_follow_the_longest_rule_then_reputation(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("x.org", "/a", "block")], "host string, path string, verdict string")
    seen = [("bad.com", True)] * 60 + [("good.com", False)] * 60 + [(None, True)]
    urls = ["http://X.org/ab?c", "http://w.x.org/b", "http://yx.org/a", "http://bad.com/", "http://good.com", None, "x"]
    judged = url_filters.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules,
                                    spark.createDataFrame(seen, "host string, bad boolean"))
    found = {r.url: (r.rule, r.verdict) for r in judged.collect()}
    assert [found[u] for u in urls[:5]] == [
        ("x.org/a", "block"), ("org/", "allow"), ("org/", "allow"), (None, "block"), (None, "allow")]


def test_domains_below_two_part_suffixes_have_their_own_rates(spark):
    # Made up for the test.
    seen = spark.createDataFrame([("a.bad.co.uk", True), ("b.good.co.uk", False), ("c.x.com", False)], "host string, bad boolean")
    found = {r.name for r in url_filters.host_reputation(seen).where("level = 'domain'").collect()}
    assert found == {"bad.co.uk", "good.co.uk", "x.com"}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (substring_dedup.remove_repeated_passages(none), suffix_dedup.remove_repeated_bytes(none),
                   near_dedup.near_duplicates(none), quality_rules.judge(none, labels),
                   quality_classifier.classify(none, labels)):
        assert result.count() == 0


@pytest.mark.parametrize("page, text", [
    ("<div class='social-history'><p>One two three.</p></div>", "One two three."),
    ("<div><p>Buy <span class='ad'>now <b>cheap</span>one<span class=ad>!</span>.</p><p>Two.</p></div>", "Buy one. Two."),
    ("<div><p data-x=don't>One</p><p>it's two.</p></div>", "One it's two."),
    ("<div><p class='open>One two.</p></div>", "One two."),
    ("<div><p>One two three four.</p><a class=ad><div>Buy</div></a><p>Five.</p></div>", "One two three four. Five."),
])
def test_markup_that_is_hard_to_read(page, text):
    assert html_extraction.main_text(page, {"p": 4.0}) == text


@pytest.mark.parametrize("piece", ["<div>a ", "<p <", "<div class=ad>a ", "<i>a</b>", "<p a='", "<div>a</p>", "<!"])
def test_time_grows_with_the_page(piece):
    begin = time.process_time()
    html_extraction.blocks(piece * 50_000)
    assert time.process_time() - begin < 10


def test_pages_keep_their_rows(spark):
    pages = [(1, "<nav>Menu</nav><article><p>One two.</p></article>"), (2, None), (3, "")]
    found = html_extraction.extract_text(spark.createDataFrame(pages, "page_id long, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {1: "One two.", 2: "", 3: ""}
    assert html_extraction.extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_columns_of_documents_survive(spark):
    docs = spark.createDataFrame([(1, "a b c", 5, 6, 7, 8, 9)],
                                 "doc_id long, text string, ratio int, gram int, bucket int, spans int, open int")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    for found in (quality_rules.judge(docs, labels), substring_dedup.remove_repeated_passages(docs)):
        assert [found.first()[c] for c in ("ratio", "gram", "bucket", "spans", "open")] == [5, 6, 7, 8, 9]
