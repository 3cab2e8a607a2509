"""Vector searches against brute force, and page text on made-up pages."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillflow.llm import ann_search, exact_search, html_text, vector_search
from tillflow.llm.vector_search import usable


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.integers(-5, 6, 8).astype(float).tolist(), "clash") for i in range(1500)]
    rows += [(2000 + i, [3.0] * 8, "copy") for i in range(300)]
    rows += [(3000, None, ""), (3001, [float("nan")] * 8, ""), (3002, [None] * 8, ""), (3003, [0.0] * 8, ""), (3004, [], "")]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, part string")


def brute(frame, step, k):
    rows = sorted((r.id, r.v) for r in frame.collect())
    ids, held = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    for i in np.flatnonzero(ids % step == 0):
        scores = held @ held[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        yield from ((int(ids[i]), n + 1, int(ids[j]), float(scores[j])) for n, j in enumerate(order))


def test_exact_search_equals_brute_force(vectors):
    frame = usable(vectors, "vec_id", "embedding")
    assert frame.where("id = 3003").count() == 1 and frame.where("id in (3000, 3001, 3002, 3004)").count() == 0
    found = exact_search.top_products(frame, F.col("id") % 50 == 0, 5)
    assert sorted(map(tuple, found.collect())) == sorted(brute(frame, 50, 5))


def test_nearest_neighbours_are_mostly_found(vectors):
    frame = usable(vectors, "vec_id", "embedding", zero=False)
    found = {(r.query_id, r.vec_id) for r in ann_search.nearest(frame, F.col("id") % 20 == 0, 20).collect()}
    true = {(q, v) for q, _, v, _ in brute(frame, 20, 20)}
    assert len(found & true) >= 0.9 * len(true)


def test_few_long_vectors_are_found_among_many_short_ones(spark):
    rng = np.random.default_rng(4)
    held = rng.normal(size=(12_000, 32))
    held /= np.linalg.norm(held, axis=1, keepdims=True)
    held[rng.random(len(held)) < 0.01] *= 10
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(held)], "id bigint, v array<double>")
    found = {(r.query_id, r.vec_id) for r in ann_search.nearest(frame, F.col("id") % 50 == 0, 20).collect()}
    true = {(q, v) for q, _, v, _ in brute(frame, 50, 20)}
    assert len(found & true) >= 0.9 * len(true)


def test_repeated_ids_take_no_other_neighbours_place(spark):
    rng = np.random.default_rng(8)
    held = {i: rng.integers(-5, 6, 8).astype(float).tolist() for i in range(1200)}
    rows = [(i, v) for i, v in held.items() for _ in range(30 if i % 10 == 0 else 1)]
    rows += [(i, rng.integers(-5, 6, 8).astype(float).tolist()) for i in range(0, 1200, 7)]
    frame = spark.createDataFrame(rows, "id bigint, v array<double>")
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    true = []
    for query in range(0, 1200, 50):
        scores = (vectors[ids == query] @ vectors.T).max(axis=0)
        best = {int(i): scores[ids == i].max() for i in np.unique(ids) if i != query}
        order = sorted(best, key=lambda i: (-best[i], i))[:5]
        true += [(query, n + 1, i, best[i]) for n, i in enumerate(order)]
    assert sorted(map(tuple, exact_search.top_products(frame, F.col("id") % 50 == 0, 5).collect())) == true
    found = {(r.query_id, r.vec_id) for r in ann_search.nearest(frame, F.col("id") % 50 == 0, 5).collect()}
    assert len(found) == len(true) and len(found & {(q, i) for q, _, i, _ in true}) >= 0.9 * len(true)


def test_a_query_reads_all_lists_within_the_ratio():
    sample = np.random.default_rng(10).normal(size=(3000, 6))
    index = ann_search.ListIndex(sample, (sample**2).sum(axis=1).max(), 400, 5)
    index.ratio = 1.5
    for query in sample[:5] / 10:
        apart = np.sqrt(((index.centroids - np.append(query, 0)) ** 2).sum(axis=1))
        within = set(np.flatnonzero(apart <= 1.5 * apart.min()).tolist())
        assert len(within) > ann_search.BEAM and len(within & set(index.visits(query).tolist())) >= 0.98 * len(within)


def test_searches_of_an_empty_table(vectors):
    empty = usable(vectors.limit(0), "vec_id", "embedding")
    assert exact_search.top_products(empty, F.lit(True), 5).count() == 0
    assert ann_search.nearest(empty, F.lit(True), 5).count() == 0


def test_page_text_without_its_surroundings(spark):
    page = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body>
    <nav><ul><li><a href=/>Home</a></li><li><a href=/a>About us</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
    <article><h1>The  title</h1><p>First &amp; longest paragraph of the article, with some text.<p>Second one<br>goes on.</p>
    <div class="ad">Buy this now.</div></article><section class="comments"><p>I liked this text, thank you.</p></section>
    <footer>&copy; Someone</footer></body></html>"""
    model = html_text.train(pages=300)
    expected = "The title\n\nFirst & longest paragraph of the article, with some text.\n\nSecond one goes on."
    pages = spark.createDataFrame([(page,), (None,), ("",), ("<",), ("<div" * 300,)], "html string")
    found = [r.t for r in pages.select(html_text.main_text(F.col("html"), model).alias("t")).collect()]
    assert found[:3] == [expected, "", ""]


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>T</title><meta charset=utf-8><style>p {}</style><body><p>Some text.</p>",
        "<head><noscript><img src=x></noscript><title>T</title><p>Some text.</p>",
        "<head><title>T</title>Some text.",
        "<p><svg/>Some <svg><path/><title>T</title></svg>text.</p>",
        "<p>Some <math><semantics><mi>text</mi><annotation>T</annotation></semantics></math>.</p>",
        "<p>Some <math><mi>text</mi><annotation/><annotation>T</math>.</p>",
    ],
)
def test_hidden_elements_end_where_browsers_end_them(page):
    assert [t for t in html_text.Page(page).texts if t] == ["Some text."]


def test_a_kept_block_has_kept_ancestors():
    logits = np.array([-1.0, -3.0, 5.0, 2.0, -1.0])
    assert html_text.decode([0, 0, 1, 0, 3], logits).tolist() == [True, True, True, True, False]
    assert not html_text.decode([0, 0, 1, 0], np.array([-1.0, -9.0, 5.0, -2.0])).any()


def test_linked_references_and_oddly_named_paragraphs_are_kept():
    prose = "The river rose in spring, and the mill stood under water for a week. " * 3
    sources = "".join(f'<li><a href="/r{i}">A long history of the river and its mills, volume {i}</a></li>' for i in range(8))
    page = (
        f"<html><body><nav class=menu><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav><article><h1>The mill</h1><p>{prose}</p>"
        f"<p class='message'>{prose}At last it dried.</p><h2>References</h2><ol>{sources}</ol></article><footer>All rights reserved</footer></body></html>"
    )
    (text,) = html_text.extract(html_text.train(), [page])
    assert text.count("volume") == 8 and "At last it dried." in text
    assert "Home" not in text and "rights" not in text


def test_broken_pages_are_read_in_linear_time():
    started = time.process_time()
    for page in ("<div>" * 50_000, "<a " * 100_000, "<div>" * 30_000 + "</section>" * 30_000):
        assert html_text.Page(page).texts.count("") == len(html_text.Page(page).texts)
    assert html_text.Page("a < b <a href").texts[-1] == "a < b"
    assert time.process_time() - started < 20


def test_shares_are_copied_by_their_own_queries_only(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 5)
    for parts in (10, 20):
        shares = spark.range(parts * 10).select("id", (F.col("id") % parts).cast("int").alias("part"), F.lit(0).alias("piece"))
        visits = spark.range(parts * 4).select(F.col("id").alias("query_id"), (F.col("id") % parts).cast("int").alias("part"))
        left, right = vector_search.dealt(shares, visits.where("part > 0"))
        assert (left.count(), right.count()) == ((parts - 1) * 10, (parts - 1) * 4)
    crowded = vector_search.dealt(shares, visits.withColumn("part", F.lit(3)))
    assert (crowded[0].count(), crowded[1].count()) == (10 * 16, 80)
