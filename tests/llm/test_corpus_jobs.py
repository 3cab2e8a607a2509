"""The corpus jobs on a small folder of tables; all rows are made up for the tests."""

import math
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from tillflow.llm import ann_search, exact_search, html_text, language_id, license_scan, packing, simhash_dedup, source_mix, token_counts, toxicity

NOTICE = "Under the MIT License. GNU general public license, mit license"
ODD = [(900, None, None, None), (901, "", "aa", "s1"), (902, "123 \n", "bb", None), (903, NOTICE, "aa", "s1"), (904, NOTICE, "aa", "s2"), (905, "word " * 5000, "aa", "s1")]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rng = np.random.default_rng(8)
    sounds = {"aa": "aeioumn", "bb": "bcdfgrl"}
    docs, labels = [], []
    for i in range(160):
        lang = "aa" if i % 3 else "bb"
        words = ["".join(rng.choice(list(sounds[lang]), 5)) for _ in range(int(rng.integers(15, 60)))]
        if i % 4 == 0:
            words[5:5] = ["zugko", "zugba", "zuglum"]
        docs.append((i, " ".join(words), lang, f"s{i % 3}"))
        labels.append((i, 1, int(i % 4 == 0)))
    vectors = [(i, rng.normal(size=6).tolist()) for i in range(200)] + [(200, None), (220, [0.0] * 6), (240, [math.nan] * 6)]
    tables = {
        "documents": (docs + ODD, "doc_id bigint, text string, lang string, source string"),
        "labels": (labels, "doc_id bigint, quality int, toxic int"),
        "embeddings": (vectors, "vec_id bigint, embedding array<double>"),
        "pages": ([(1, "u", "<html><body><article><p>Rain fell all day, and the river rose.</p></article></body></html>"), (2, None, None), (3, "w", "")], "page_id bigint, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, source):
    return {r.doc_id: r for r in spark.read.parquet(f"{source}/documents.parquet").collect()}


def test_one_row_for_each_document(spark, source, docs):
    counts = {r.doc_id: r.tokens for r in token_counts.count_tokens(spark, source).collect()}
    assert set(counts) == set(docs) and counts[900] == counts[901] == 0 and counts[905] >= 5000


def test_mix_columns(spark, source, docs):
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for i, r in docs.items()}
    per_source = {}
    for i, r in docs.items():
        per_source[r.source] = per_source.get(r.source, 0) + size[i]
    rows = source_mix.mix_sources(spark, source).collect()
    weights = dict(zip(["s0", "s1", "s2", None], [5, 2, 1, 5]))
    targets, left, open_ = {}, 1.5 * sum(size.values()), set(weights)
    while open_:
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * per_source[s]}
        targets |= {s: 2 * per_source[s] for s in full} if full else share
        left -= sum(targets[s] for s in full)
        open_ = open_ - full if full else set()
    taken = {}
    for r in rows:
        assert (r["size"], r.source_size) == (size[r.doc_id], per_source[docs[r.doc_id].source])
        assert r.target == pytest.approx(targets[docs[r.doc_id].source]) and 0 <= r.taken <= 2 * r["size"]
        taken[docs[r.doc_id].source] = taken.get(docs[r.doc_id].source, 0) + r.taken
    assert len(rows) == len(docs) and all(abs(taken[s] - targets[s]) <= 5000 for s in taken)
    assert sorted(rows) == sorted(source_mix.mix_sources(spark, source).collect())


def test_searches_equal_brute_force(spark, source):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{source}/embeddings.parquet").collect() if r.embedding and not math.isnan(r.embedding[0])}

    def brute(step, k, change=lambda x: x, zero=True):
        held = {i: np.array([change(x) for x in v]) for i, v in vectors.items() if zero or any(v)}
        return {(q, rank): i for q in held if q % step == 0 for rank, i in enumerate(sorted(held.keys() - {q}, key=lambda i: (-(held[q] @ held[i]), i))[:k], 1)}

    exact = exact_search.search_quantized(spark, source).collect()
    assert {(r.query_id, r["rank"]): r.vec_id for r in exact} == brute(50, 5, lambda x: math.floor(256 * x))
    near = {(r.query_id, r.vec_id) for r in ann_search.search_neighbours(spark, source).collect()}
    true = {(q, i) for (q, _), i in brute(20, 20, zero=False).items()}
    assert len(near) == len(true) and len(near & true) >= 0.9 * len(true)


def test_license_columns(spark, source):
    found = {r.doc_id: r for r in license_scan.scan_licenses(spark, source).collect()}
    r = found[903]
    assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.score) == (10, 3, 2, 8, "gpl,mit", 1.0)
    assert (found[900].n_words, found[900].n_base, found[900].first_word, found[900].base_labels, found[900].score) == (0, 0, None, "", 0.0)


def test_pages_columns(spark, source):
    found = {r.page_id: (r.url, r.text, r.n_chars) for r in html_text.extract_pages(spark, source).collect()}
    assert found == {1: ("u", "Rain fell all day, and the river rose.", 38), 2: (None, "", 0), 3: ("w", "", 0)}


def test_near_duplicate_columns(spark, source, docs):
    found = {r.doc_id: r for r in simhash_dedup.find_near_duplicates(spark, source).collect()}
    assert set(found) == set(docs)
    assert found[903].fingerprint == found[904].fingerprint and found[904].component_id == 903
    assert found[900].fingerprint == "0" * 16 and found[901].component_id == 900
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in found.values())


def test_packed_columns(spark, source, docs):
    packed = packing.pack_documents(spark, source).toPandas()
    assert set(packed["doc_id"]) == set(docs) and packed.groupby("sequence_id")["length"].sum().max() <= 2048
    empty = packed[packed["doc_id"] == 900].iloc[0]
    assert (empty["piece"], empty["start"], empty["length"], empty["ids_crc32"]) == (0, 0, 1, zlib.crc32(bytes(4)))
    assert packed["sequence_id"].nunique() == math.ceil(packed["length"].sum() / 2048)


def test_predictions_of_held_out_documents(spark, source, docs):
    held_out = {i for i in docs if zlib.crc32(str(i).encode()) % 4 == 2}
    languages = {r.doc_id: r for r in language_id.identify_languages(spark, source).collect()}
    toxic = {r.doc_id: r for r in toxicity.score_toxicity(spark, source).collect()}
    for found in (languages, toxic):
        assert {i for i, r in found.items() if r.held_out} == held_out and set(found) == set(docs)
        assert all(0 <= r.score <= 1 for r in found.values())
    assert {languages[i].lang_pred for i in (900, 901, 902)} == {"und"}
    own = [i for i in held_out if i < 900]
    assert np.mean([languages[i].lang_pred == docs[i].lang for i in own]) > 0.9
    assert all(r.predicted == (r.score >= 0.3) for r in toxic.values())
    assert np.mean([toxic[i].predicted == (i % 4 == 0) for i in own]) > 0.8


def test_the_pipeline_packs_what_its_stages_keep(spark, source, docs):
    packed = corpus_pipeline.run(spark, source).toPandas()
    kept = set(packed["doc_id"])
    assert kept <= set(docs) and not {903, 904} <= kept
    assert packed.groupby("sequence_id")["length"].sum().max() <= 2048
    assert len([i for i in kept if i < 900 and i % 4]) > 60 > len([i for i in kept if i < 900 and i % 4 == 0])
