"""Text operators against brute force, exact round trips and held-out rows. All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from fraudscope.llm import decontaminate, domain_score, jaccard_join, main_text, near_vectors, pieces, quality, shards, toxicity, warc

ODD_TEXTS = [None, "", "  \n\t ", "one", "Ünï cödé 漢字 🎉", "a b c d e", "A B C D E", "x " * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = [r.choice(words) for _ in range(60)]
        for edits in (0, 0, 1, 2, 3, 8):
            copy = list(base)
            for _ in range(edits):
                copy[r.randrange(60)] = r.choice(words)
            texts.append(" ".join(copy))
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, set string")


def _rows(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.mark.parametrize("gathered", [jaccard_join.GATHERED_NGRAMS, 100])
def test_jaccard_components_equal_brute_force(docs, monkeypatch, gathered):
    monkeypatch.setattr(jaccard_join, "GATHERED_NGRAMS", gathered)  # the small one compares groups piece by piece
    grams = {}
    for i, text in _rows(docs).items():
        w = text.lower().split() if text.isascii() else text.split()
        grams[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())
    similar = lambda a, b: 100 * len(grams[a] & grams[b]) >= 75 * len(grams[a] | grams[b]) > 0
    links = {a: sum(similar(a, b) for b in grams if b != a) for a in grams}
    root = {i: i for i in grams}
    for _ in grams:
        for a in grams:
            for b in grams:
                if similar(a, b):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = {r.doc_id: (r.n_shingles, r.n_links, r.component_id) for r in jaccard_join.jaccard_components(docs).collect()}
    assert got == {i: (len(g), links[i], root[i]) for i, g in grams.items()}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert jaccard_join.jaccard_components(none).count() == 0
    assert shards.byte_balanced_shards(none).count() == 0
    assert pieces.piece_codes(none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in quality.quality_scores(docs, labels).collect()} == {0.5}
    assert toxicity.toxicity_scores(none, labels).count() == 0
    assert domain_score.domain_scores(none, labels).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark):
    r = random.Random(9)
    texts = [None, "", *ODD_TEXTS[4:6]] + ["x" * r.randrange(900) for _ in range(1500)] + ["twice " * r.randrange(99) for _ in range(300)] * 2 + ["copied " * 30] * 900
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, size int, place int")
    rows = shards.byte_balanced_shards(docs, shards=5).collect()
    sizes = {i: len((t or "").encode()) + 8 for i, t in enumerate(texts)}
    assert {q.doc_id: (q["size"], q.text_crc32) for q in rows} == {i: (n, zlib.crc32((texts[i] or "").encode())) for i, n in sizes.items()}
    bytes_of, share = Counter(), sum(sizes.values()) / 5
    homes = {}
    for q in rows:
        bytes_of[q.shard] += q["size"]
        homes.setdefault(texts[q.doc_id] or "", set()).add(q.shard)
    assert set(bytes_of) == set(range(5)) and all(abs(n - share) <= (shards.KEPT_TOGETHER + 0.01) * share for n in bytes_of.values())
    assert {t for t, at in homes.items() if len(at) > 1} == {"copied " * 30}  # more than a shard's worth
    for s in range(5):
        assert sorted(q.slot for q in rows if q.shard == s) == list(range(sum(q.shard == s for q in rows)))


def test_benchmark_passages_are_found_and_others_left(spark):
    item = " ".join(f"q{i}" for i in range(30))
    changed = item.replace("q29", "other")
    rows = [(1, f"before it {item} after it"), (2, f"x {changed}"), (3, "q0 q1 q2 q3 q4 q5 and nothing else of it"), (4, None), (5, "")]
    found = decontaminate.benchmark_passages(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item), (8, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.start) for r in found.collect()} == {(1, 7, 2), (2, 7, 1)}


def test_benchmark_passages_with_another_ending_are_found(spark):
    r = random.Random(4)
    items, rows = [], []
    for i in range(600):
        words = [f"i{i}w{k}" for k in range(r.randrange(25, 61))]
        changed = (len(words) - 4) // 7  # as many last words as leave a similarity of 0.75
        items.append((i, " ".join(words)))
        rows.append((i, " ".join(["before", *words[:-changed], *(f"d{i}x{k}" for k in range(changed + 5))])))
    found = decontaminate.benchmark_passages(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((q.doc_id, q.item_id, q.start) for q in found.collect()) == [(i, i, 1) for i in range(600)]


def test_pieces_equal_the_library(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = pieces.PieceCoder(model).library
    texts = _rows(docs)
    for r in pieces.piece_codes(docs, model).collect():
        ids = library.encode(texts[r.doc_id]) + [library.eos_id()]
        assert r.ids == " ".join(map(str, ids)) and r.n_tokens == len(ids) and r.decoded == library.decode(ids)


def test_archives_round_trip(spark):
    pages = [(1, "http://a", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://c", None), (4, "http://d", "é"), (1, "http://a", "<p>same</p>"),
             (5, "http://e", ""), (6, "http://f x\ny", "long " * 200_000), (4, "http://d", "another"), (None, "http://n", "no id")]
    docs = spark.createDataFrame([(*p, 7, "x") for p in pages], "page_id long, url string, html string, refers_to int, type string")
    got = Counter(tuple(r) for r in warc.archived_pages(docs).collect())
    last = {}
    for page, _, body in pages[:-1]:
        last[body or ""] = max(page, last.get(body or "", 0))
    expected = Counter()
    for page, _, body in pages[:-1]:
        raw, first = (body or "").encode(), last[body or ""]
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        expected[page, len(raw), digest, *(("response", None) if page == first else ("revisit", first))] += 1
    assert got == expected
    assert warc.archived_pages(docs.limit(0)).count() == 0


def test_neighbouring_ranges_are_read_at_once():
    assert warc.coalesced([(0, 10), (10, 5), (10_000_000, 7)]) == [(0, 15, [(0, 10), (10, 5)]), (10_000_000, 7, [(10_000_000, 7)])]


def test_main_text_leaves_out_what_is_around_the_article():
    body = "".join(f"<p>Sentence {i} of the article, long enough &amp; plain.</p>" for i in range(4))
    page = (f"<html><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use cookies</div><article><h1>Title</h1>{body}"
            "<div class=comments><p>First!</p></div></article><footer>Legal</footer><script>var a='<p>no</p>'</script></body></html>")
    assert main_text.main_text(page) == "\n\n".join(["Title"] + [f"Sentence {i} of the article, long enough & plain." for i in range(4)])
    assert main_text.main_text("") == "" and main_text.main_text("<p>a  b<p>c") == "a b\n\nc"


@pytest.mark.parametrize("icon", ["<svg class='i'/>", "<svg/>", "<svg a='>' />", "<svg viewBox='0 0 1 1'><path d='M0'/><text>no</text></svg>"])
def test_main_text_goes_on_after_an_icon(icon):
    assert main_text.main_text(f"<body>{icon}<article><p>One sentence.</p>{icon}<p>Another one.</p></article></body>") == "One sentence.\n\nAnother one."


def test_deeply_nested_pages_take_time_in_proportion():
    def seconds(depth, tag):
        page = tag * depth + "<p>Some text of the page.</p>" + "</div>" * depth
        start = time.process_time()
        assert main_text.main_text(page) == "Some text of the page."
        return time.process_time() - start

    assert seconds(20_000, "<div>") < 2


def test_page_texts_on_a_table(spark):
    rows = [(1, "http://a", "<p>a</p><p>b", 5), (2, None, None, 5), (3, "c", "", 5), (1, "http://a", "<p>a</p><p>b", 5), (None, "d", "<b>é🎉</b>", 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = Counter(tuple(r) for r in main_text.page_texts(pages).collect())
    assert got == Counter({(1, "http://a", "a\n\nb", 4): 2, (2, None, "", 0): 1, (3, "c", "", 0): 1, (None, "d", "é🎉", 2): 1})
    assert main_text.page_texts(pages.limit(0)).count() == 0


@pytest.mark.parametrize("start, end", [
    ("<div class='content has-sidebar'>", "</div>"), ("<div class='no-sidebar'>", "</div>"), ("<div id='search-results'>", "</div>"),
    ("<div class='search'>", "</div>"), ("<div class=banner><article>", "</article></div>"), ("<form action='/'>", "</form>"),
    ("<form action='/'><div class=banner>", "</div></form>"),
    ("<svg-icon name=x></svg-icon><div>", "</div>")])
def test_main_text_keeps_the_article_whatever_its_wrapper_is_called(start, end):
    body = [f"Sentence {i} of the article, which is long enough to count." for i in range(6)]
    page = (f"<html><body><nav><a href='/'>Home</a></nav>{start}<div class='article-header'><h1>Title</h1></div>{''.join(f'<p>{b}</p>' for b in body)}"
            f"<div class=comments><p>{'A long answer. ' * 40}</p></div>{end}<div class=sidebar><p>More to read</p></div></body></html>")
    assert main_text.main_text(page) == "\n\n".join(["Title", *body])


def test_near_vectors_equal_brute_force(spark):
    r = np.random.default_rng(3)
    base = r.normal(size=(40, 16))
    x = np.concatenate([base, base + r.normal(size=base.shape) * 0.05, base[:5]])
    rows = [(i, v.tolist(), i % 2 if i < 80 else None) for i, v in enumerate(x)] + [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1)]
    got = {q.vec_id: q for q in near_vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    for i in range(80):
        links = [j for j in range(80) if j != i and j % 2 == i % 2 and unit[i] @ unit[j] >= 0.93]
        assert got[i].n_links == len(links) and got[i].component_id == min([i, *links])
    assert all(got[i].n_links == 0 and got[i].kept for i in (80, 84, 100, 101, 102))


def test_near_vectors_lose_no_pair_between_many_lists(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "LIST_ROWS", 50)
    r = np.random.default_rng(8)
    x = r.normal(size=32) + r.normal(size=(1500, 32)) * 0.27  # one dense region, cut into many lists
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    assert 100_000 < links.sum() < 2_000_000
    assert {q.vec_id: q.n_links for q in near_vectors.near_vector_groups(rows).collect()} == dict(enumerate(links))


def test_classifiers_on_held_out_rows(spark):
    base = os.path.join(data_root(), "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(base, f"{t}.parquet")) for t in ("documents", "labels"))
    for scores, label, bad in ((quality.quality_scores(docs, labels), "quality", 0), (toxicity.toxicity_scores(docs, labels), "toxic", 1)):
        rows = scores.join(labels, "doc_id").where("held_out").collect()
        assert all(0 <= r.score <= 1 for r in rows)
        share = lambda value: np.mean([r.predicted == value for r in rows if r[label] == value])
        assert share(bad) >= 0.9 and share(1 - bad) >= 0.97


def test_classifiers_on_odd_rows(spark, docs):
    labels = spark.createDataFrame([(i, i % 2, i % 2, "x") for i in range(8, 60)] + [(9, None, None, "x"), (None, 1, 1, "x"), (10, 7, 7, "x")], "doc_id long, quality int, toxic int, text string")
    odd = docs.withColumns({"label": F.lit(1), "score": F.lit(0.5), "held_out": F.lit("x")}).unionByName(docs.limit(3).withColumns({"label": F.lit(1), "score": F.lit(0.5), "held_out": F.lit("x")}))
    for scores in (quality.quality_scores(odd, labels), toxicity.toxicity_scores(odd, labels)):
        rows = scores.collect()
        assert len(rows) == odd.count() and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows)
        assert len({r.score for r in rows if r.doc_id in (0, 1, 2)}) == 1  # null, empty and blank


def test_network_gradients_match_differences():
    r = np.random.default_rng(0)
    p = {k: v.astype(np.float64) for k, v in toxicity.start_weights().items()}
    mask = np.arange(toxicity.WINDOW)[:, None] < np.array([24, 3, 1])
    x, y = r.normal(size=(toxicity.WINDOW, 3, toxicity.INPUTS)) * mask[:, :, None], np.array([0, 1, 1])
    loss = lambda: float(np.mean(np.log1p(np.exp(-(2 * y - 1) * toxicity._forward(p, x, mask)))))
    g = toxicity.gradients(p, x, mask, y)
    for k, v in p.items():
        at = tuple(r.integers(0, n) for n in v.shape)
        kept = v[at]
        v[at] = kept + 1e-3
        more = loss()
        v[at] = kept - 1e-3
        assert abs((more - loss()) / 2e-3 - g[k][at]) < 1e-4
        v[at] = kept


def test_target_texts_score_lower(spark):
    r = random.Random(1)
    text = lambda words: " ".join(r.choice(words) for _ in range(40))
    good, other = [f"g{i}" for i in range(20)], [f"o{i}" for i in range(20)]
    rows = [(i, text(good if i < 50 else other)) for i in range(200)] + [(200, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {q.doc_id: q.score for q in domain_score.domain_scores(docs, docs.where("doc_id < 40")).collect()}
    assert max(got[i] for i in range(50)) < min(got[i] for i in range(50, 200)) and got[200] is None


def test_packed_counts_round_trip():
    counts = np.array([[0, 3, 70_000, 2**39], [1, 300, 2, 2**31]])
    for given in (counts, counts[:, :0], counts[:, 2:3]):
        assert (domain_score._unpacked(domain_score._packed(*given), 2) == given).all()


def test_domain_scores_equal_brute_force(docs, monkeypatch):
    monkeypatch.setattr(domain_score, "BLOCK_BYTES", 5_000)  # many blocks from few rows
    texts = {i: t.lower().encode().split() for i, t in _rows(docs).items()}
    targets = {i for i in texts if i % 3 == 0}
    vocabulary = len({w for t in texts.values() for w in t})
    expected = {}
    for i, text in texts.items():
        means = []
        for some in (targets, texts.keys()):
            other = [texts[j] for j in some if j != i]
            words = Counter(w for t in other for w in t)
            pairs = Counter(p for t in other for p in zip(t, t[1:]))
            total, loss = sum(words.values()), 0.0
            for before, w in zip([None, *text], text):
                p = (words[w] + domain_score.SMOOTHING) / (total + domain_score.SMOOTHING * vocabulary)
                if words[before]:
                    p = domain_score.BIGRAM * min(1, pairs[before, w] / words[before]) + (1 - domain_score.BIGRAM) * p
                loss -= math.log(p)
            means.append(loss / max(1, len(text)))
        expected[i] = means
    wanted = docs.where("doc_id % 3 = 0").select("doc_id")
    got = domain_score.domain_scores(docs, wanted).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        assert r.n_tokens == len(texts[r.doc_id])
        if r.n_tokens:
            assert np.allclose([r.target_loss, r.background_loss], expected[r.doc_id], atol=1e-4)
        else:
            assert r.score is None


def test_domain_scores_keep_over_a_million_words_apart(spark):
    texts = [[f"{i}.{k // 2}" for k in range(200_000)] for i in range(11)] + [["0.1", "0.1", "0.2"]]  # each word twice in a row
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {q.doc_id: q for q in domain_score.domain_scores(docs, docs.where("doc_id = 0")).collect()}
    vocabulary, smoothing, weight = 1_100_000, domain_score.SMOOTHING, domain_score.BIGRAM
    floor = lambda total: smoothing / (total + smoothing * vocabulary)
    assert math.isclose(got[5].background_loss, -math.log(floor(2_000_003)), rel_tol=1e-9)  # no other text has its words
    assert math.isclose(got[5].target_loss, -math.log(floor(200_000)), rel_tol=1e-9)
    single = lambda n: (n + smoothing) / (200_000 + smoothing * vocabulary)
    expected = [single(2), weight * 0.5 + (1 - weight) * single(2), weight * 0.5 + (1 - weight) * single(2)]
    assert math.isclose(got[11].target_loss, -sum(map(math.log, expected)) / 3, rel_tol=1e-9)
