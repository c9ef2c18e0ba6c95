"""Each operator on small tables against brute force or hand-worked results. All texts are made up."""

import itertools
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import (chat_format, decontaminate, embedding_dup, html_text, language_id, lm_score, near_dup, quality,
                         url_filter)

WORDS = [a + b for a in "bdfgklmn" for b in ("a", "e", "ing", "ou", "er")]


def _prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _groups(ids, links):
    part = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
    return part


def test_near_duplicates_match_brute_force(spark):
    texts = {i: _prose(i // 6, 120).split() for i in range(60)}
    for i, words in texts.items():  # copies of every sixth text, more changed from one to the next
        for k in range(i % 6):
            words[(k * 29 + 3) % 120] = f"new{i}"
    rows = [(i, " ".join(w).upper() if i % 2 else "\t".join(w), "x") for i, w in texts.items()]
    rows += [(100, None, "x"), (101, "", "x"), (102, " \n", None), (103, "one two", "x"), (104, "One\ntwo", "x"), (104, "One\ntwo", "x")]

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t, _ in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = _groups(sets, links)
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = near_dup.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), want[i], want[i] == i) for i in sets}
    assert near_dup.near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_passages_match_brute_force(spark):
    items = [(1, _prose(1, 30)), (2, _prose(2, 13)), (3, "Short, item!"), (4, None), (5, "..."), (1, _prose(1, 30)), (None, "da de")]
    docs = [(1, _prose(7, 40) + " " + _prose(1, 30)[5:].upper() + " x " + _prose(2, 13)), (2, _prose(2, 12)), (3, "a short-item b short item"),
            (4, None), (5, ""), (6, _prose(1, 30) * 2)]
    def words(t):
        return re.findall(r"[^\x00-/:-`{-\x7f]+", (t or "").lower())

    want = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(13, len(p))
            if item is None or not n:
                continue
            for i, j in itertools.product(range(len(w) - n + 1), range(len(p) - n + 1)):
                if w[i:i + n] == p[j:j + n]:
                    hit |= set(range(i, i + n))
                    found.add(str(item))
        want[doc] = (len(w), len(hit), sorted(found))
    got = decontaminate.contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in got.collect()} == want


def test_proximity(spark):
    index = spark.createDataFrame([(1, 0, 7), (1, 3, 8), (1, 50, 8), (2, 9, 8), (2, 4, 7)], "doc_id long, pos int, term long")
    assert sorted(map(tuple, decontaminate.proximity_matches(index, 7, 8, 4).collect())) == [(1, 0, 3)]


def test_embeddings_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dup, "TILE_ROWS", 16)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 16))
    x = np.repeat(base, 5, 0) + rng.normal(size=(60, 16)) * rng.choice([0, 0.1, 0.25], (60, 1))
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], []]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(100 + i, v) for i, v in enumerate(odd)]
    unit = x.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = [(a, b) for a, b in itertools.combinations(range(60), 2) if unit[a] @ unit[b] >= 0.95]
    part = _groups([r[0] for r in rows], links)
    got = embedding_dup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (sum(i in pair for pair in links), part[i]) for i, _ in rows}


def test_embeddings_at_the_threshold(spark, monkeypatch):
    """Long and extreme vectors whose cosines lie closer to the threshold than their int8 codes can tell."""
    monkeypatch.setattr(embedding_dup, "TILE_ROWS", 8)
    rng = np.random.default_rng(5)
    first, *others = np.linalg.qr(rng.normal(size=(1100, 31)))[0].T
    cosines = 0.95 + np.linspace(-3e-3, 3e-3, 30)
    x = [first * 1e200, *((c * first + np.sqrt(1 - c * c) * o) * 1e-200 for c, o in zip(cosines, others))]
    df = spark.createDataFrame([(i, v.tolist(), "x", "x") for i, v in enumerate(x)], "vec_id long, embedding array<double>, codes string, block string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dup.near_duplicate_vectors(df).collect()}
    assert got == {0: (15, 0)} | {i: (int(c > 0.95), 0 if c > 0.95 else i) for i, c in enumerate(cosines, 1)}
    assert embedding_dup.near_duplicate_vectors(df.limit(0)).count() == 0


def test_first_labels_by_hash(spark):
    rows = spark.range(2000).selectExpr("id % 1500 as id", "cast(id % 2 as double) as label")
    want = sorted(map(tuple, rows.selectExpr("xxhash64(id)", "id", "label").collect()))
    for most in (0, 1, 700, 2000, 5000):
        assert [tuple(r) for r in quality._first_by_hash(rows, most).collect()] == [r[1:] for r in want[:most]]


def test_language_of_texts_and_of_odd_rows(spark):
    kinds = {"aa": "shorn thing the and", "bb": "über schön und der", "cc": "niño mañana que los"}
    rows = [(f"{t} {t} {k}", name) for name, t in kinds.items() for k in range(5)]
    model = language_id.train(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    asked = spark.createDataFrame([("the thing",), ("schön der",), ("que mañana",), (None,), ("",), ("12 ! ½ ² Ⅷ",)], "text string")
    assert [r.lang_pred for r in language_id.identify(asked, model).collect()] == ["aa", "bb", "cc", "und", "und", "und"]
    nothing = language_id.train(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language_id.identify(asked, nothing).collect()} == {"und"}
    for n, apart in ((2, 4), (4, 6), (7, 9), (20, 10)):
        assert min((a != b).sum() for a, b in itertools.combinations(language_id.codewords(n), 2)) >= apart


def test_quality_learns_from_other_folds_only(spark):
    docs = spark.createDataFrame([(i, _prose(i, 80).replace(" ", "### " if i % 3 == 0 else " ")) for i in range(300)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 3 != 0 as int) as quality")
    scores = {r.doc_id: r.score for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 != 0) for i in range(300)) and 0 <= scores[900] == scores[901] <= 1
    untrained = quality.train(docs, labels.limit(0))
    assert {r.score for r in quality.score(docs, untrained).collect()} == {0.5}


@pytest.mark.parametrize("page, text", [
    ("", ""), ("plain  text", "plain text"), ("<p>a<script>var x='</p>'", "a"),
    ("<body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One <b>t</b>wo<br>three<p>Four</article><div class='comments'><p>Nice!</div><footer>f</footer>", "A & B\nOne two three\nFour"),
    ("<body><div><section><h2>First</h2><p>Some words here</p></section><section><p>Other longer words here</p></section></div><div id=cookie-notice>Accept</div></body>", "First\nSome words here\nOther longer words here"),
    ("<body><div class='content-sidebar-wrap'><p>One two three</p></div><div class='sidebar'><p>Aside</p></div></body>", "One two three"),
    ("<body><form><div class='sidebar'><main><p>One two three</p><div class='comments'><article>Nice!</article></div></main></div></form></body>", "One two three"),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("tag", ["div", "article"])
@pytest.mark.parametrize("frame", ["{}", "<div id=page>{}</div>"])
def test_article_in_several_blocks(tag, frame):
    parts = [[_prose(10 * k + i, size) for i in range(4)] for k, size in enumerate((80, 80, 30))]
    blocks = "".join(f"<{tag}>" + "".join(f"<p>{t}</p>" for t in part) + f"</{tag}>" for part in parts)
    assert html_text.main_text(f"<html><body>{frame.format(blocks)}</body></html>") == "\n".join(t for part in parts for t in part)
    links = "<div>" + "<a href=/x>More to read</a> " * 9 + "</div><div>All rights reserved</div>"
    assert html_text.main_text(f"<html><body>{frame.format(blocks)}{links}</body></html>") == "\n".join(t for part in parts for t in part)


@pytest.mark.parametrize("part, ending", [('<a "', ""), ('<a "', "x>"), ("<a ", '">'), ("<div>", "x"), ("<p><table><div>", "x"), ("<script ", "")])
def test_hostile_pages_take_linear_time(part, ending):
    started = time.monotonic()
    html_text.main_text(part * (1_000_000 // len(part)) + ending)
    assert time.monotonic() - started < 15


def test_pages_as_a_table(spark):
    rows = [(1, None, "u", "mine"), (2, "", None, "mine"), (3, "<p>a &lt; b", "u", None), (3, "<p>a &lt; b", "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, url string, text string")
    got = html_text.extract_text(pages)
    assert got.columns == ["page_id", "url", "text"]
    assert sorted(r.text for r in got.collect()) == ["", "", "a < b", "a < b"]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_subdomains_share_the_distrust_in_their_parent(spark):
    urls = ["http://shop.bad.com/x", "http://bad.com/ads/1", "http://www.shop.bad.com/", "http://good.com/", "http://10.0.0.1/", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = url_filter.domain_links(pages)
    assert sorted(map(tuple, links.collect())) == [("://shop.bad.com", "://bad.com"), ("://www.shop.bad.com", "://shop.bad.com")]
    got = url_filter.judge_urls(pages, [url_filter.Rule("block", "bad.com", "/ads/")], links)
    assert {r.page_id: r.verdict for r in got.collect()} == {0: "block", 1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}
    assert url_filter.judge_urls(pages.limit(0), [], links.limit(0)).count() == 0


def test_propagated_mass_matches_plain_pagerank(spark):
    draw = random.Random(8)
    links = {(draw.randrange(12), draw.randrange(12)) for _ in range(40)}
    out = Counter(a for a, _ in links)
    edges = spark.createDataFrame([("trust", str(a), str(b), 1 / out[a]) for a, b in links], "kind string, host string, to string, share double")
    seeds = spark.createDataFrame([("trust", "0", 0.25), ("trust", "5", 0.75)], "kind string, host string, seed double")
    seed = np.zeros(12)
    seed[[0, 5]] = 0.25, 0.75
    mass = seed
    for _ in range(20):
        sent = np.zeros(12)
        for a, b in links:
            sent[b] += mass[a] / out[a]
        mass = 0.85 * sent + 0.15 * seed
    got = {int(r.host): r.mass for r in url_filter.propagate(edges, seeds).collect()}
    assert [got.get(i, 0.0) for i in range(12)] == pytest.approx(list(mass))


def test_urls_by_rule_and_by_links(spark):
    pages = spark.createDataFrame([(1, "http://A.good.org/x?q"), (2, "https://bad.net/y"), (3, "http://friend.com/"), (4, "http://shady.com/p#f"), (5, None), (6, "no url")], "page_id long, url string")
    links = spark.createDataFrame([("http://a.good.org/x", "http://friend.com/"), ("http://shady.com/p", "http://bad.net/")], "source string, target string")
    rules = [url_filter.Rule("allow", "good.org"), url_filter.Rule("block", "net"), url_filter.Rule("block", "org")]
    got = url_filter.judge_urls(pages, rules, links).select("page_id", "host", "path", "rule", "verdict").orderBy("page_id")
    assert [tuple(r) for r in got.collect()] == [
        (1, "a.good.org", "/x", "good.org/", "allow"), (2, "bad.net", "/y", "net/", "block"), (3, "friend.com", "/", None, "allow"),
        (4, "shady.com", "/p", None, "block"), (5, "", "", None, "allow"), (6, "", "", None, "allow")]


def test_target_like_texts_score_lower(spark):
    rows = [(i, " ".join(random.Random(i).choices(WORDS[:20] if i % 2 else WORDS[20:], k=60)), i % 2 == 1 and i < 150) for i in range(200)] + [(900, None, None), (901, " ", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, wanted boolean")
    got = {r.doc_id: r.difference for r in lm_score.score(docs, "wanted").collect()}
    assert got[900] is None and got[901] is None
    assert max(got[i] for i in range(151, 200, 2)) < min(got[i] for i in range(150, 200, 2))


def test_losses_match_full_counts(spark, monkeypatch):
    monkeypatch.setattr(lm_score, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(lm_score, "RANGE_BYTES", 5000)
    texts = {i: _prose(i, 30).split() + [f"rare{i // 2}"] * 2 for i in range(120)}
    wanted = {i for i in texts if i % 7 == 0}
    docs = spark.createDataFrame([(i, " ".join(w), i in wanted) for i, w in texts.items()], "doc_id long, text string, wanted boolean")
    got = {r.doc_id: (r.n_words, r.target_loss, r.background_loss) for r in lm_score.score(docs.repartition(3), "wanted").collect()}
    assert len(got) == len(texts)
    for i in (0, 1, 2, 7, 119):
        counts = []
        for ids in (texts, wanted):
            others = [["", *texts[k]] for k in ids if k != i]
            counts.append((Counter(w for t in others for w in t), Counter(p for t in others for p in itertools.pairwise(t)), sum(len(t) - 1 for t in others)))
        own = ["", *texts[i]]
        words, pairs = (np.array([[c[k][g] for g in found] for c in counts]) for k, found in enumerate((own, list(itertools.pairwise(own)))))
        assert got[i] == pytest.approx((32, *lm_score.losses(words, pairs, np.array([c[2] for c in counts]))))


def test_background_fills_in_for_a_small_target():
    words, pairs = np.array([[50, 8, 900, 3], [0, 0, 0, 0]]), np.array([[2, 7, 1], [0, 0, 0]])
    target, background = lm_score.losses(words, pairs, np.array([100_000, 0]))
    assert target == background
    target, background = lm_score.losses(words, pairs, np.array([100_000, 10]))
    assert 0 < target - background < np.log(2)


def test_speakers_do_not_depend_on_the_block_size(spark, monkeypatch):
    draw = random.Random(5)
    lines = [(c, k, ("user", "assistant")[k % 2], ("User: " if k % 2 == 0 and draw.random() < 0.4 else "") + _prose(c * 99 + k, 60 if k % 2 else 6)) for c in (1, 2) for k in range(70)]
    df = spark.createDataFrame([*lines, lines[0], (3, 0, None, None), (None, 1, "user", "x")], "conv_id long, turn long, role string, text string")
    model = chat_format.train(df)
    whole = sorted(map(tuple, chat_format.recover_roles(df, model).collect()))
    monkeypatch.setattr(chat_format, "BLOCK_LINES", 4)
    assert sorted(map(tuple, chat_format.recover_roles(df, model).collect())) == whole
    assert len(whole) == 141 and [r[2] for r in whole[:140]] == [r[2] for r in lines]
    assert whole[0][4].startswith("<|user|>\n") and "User:" not in whole[0][4]
    assert chat_format.recover_roles(df.where(F.lit(False)), model).count() == 0


def test_every_different_line_of_a_transcript_stays(spark):
    # Chat lines made up for this test.
    rows = [(1, 0, "user", "b?"), (1, 0, "user", None), (1, 0, "user", "b?"), (1, None, "user", "late"), (1, 1, "assistant", "d"), (1, 1, "assistant", "c"), (2, -5, "user", "x\r\n\nx")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = chat_format.recover_roles(df, chat_format.train(df)).orderBy("conv_id", "line").collect()
    assert [(r.conv_id, r.line, r.turn, r.rendered.split("\n")[-1]) for r in got] == [
        (1, 0, 0, ""), (1, 1, 0, "b?"), (1, 2, 1, "c"), (1, 3, 1, "d"), (1, 4, None, "late"), (2, 0, -5, "x"), (2, 1, -5, ""), (2, 2, -5, "x")]
