"""Text operators against brute force, public tokenizers and held-out rows; all texts are made up for the tests."""

import os
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tillflow.llm import language_id, license_scan, packing, simhash_dedup, source_mix, token_counts, toxicity
from tillflow.llm.components import components

ODD_TEXTS = [None, "", " ", "a", "a  b ", "\n\n", "日本 語 🙂", "x" * 5000, "one two three " * 900, "<|endoftext|> <s>"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(ODD_TEXTS * 3)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, part string")


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_unigram_tokenizer():
    path = tokenizer_file("piece_bpe_32k.model")
    pieces = token_counts.vocabulary(path)
    own = token_counts.PieceCounter(pieces)
    public = Tokenizer(models.Unigram(pieces, 0, True))
    public.pre_tokenizer = pre_tokenizers.Metaspace()
    for text in filter(None, [*ODD_TEXTS, "The quick brown fox; it's 3.14!", "a▁b ▁"]):
        assert own.tokens(text) == len(public.encode(text).ids)


def test_token_counts_take_the_piece_that_starts_first_on_a_tie():
    counter = token_counts.PieceCounter([("▁", -1.0), ("a", -1.0), ("▁a", -2.0), ("b", -1.0)])
    assert counter.tokens("a") == 1
    assert counter.tokens("a??b") == 3


def test_license_phrases_and_notices():
    templates = license_scan.Templates(license_scan.PHRASES, license_scan.NOTICES, {})
    words = license_scan.words_of("Released under the MIT-License. mit license; not mit licensed, CC BY 4.0")
    found = templates.find(words)
    assert [(f[0], f[2]) for f in found if f[1]] == [("cc-by", 10), ("mit", 3), ("mit", 5)]
    notice = next(t for t, label in license_scan.NOTICES.items() if label == "mit-notice")
    blurred = notice.replace("granted", "given").replace("charge", "cost")
    labels = {f[0] for f in templates.find(license_scan.words_of("Hello there. " + blurred + " Bye."))}
    assert labels == {"mit-notice"}
    assert not templates.find(license_scan.words_of("the use of this software and the rights to it"))


def test_license_blocks_equal_brute_force():
    rng = np.random.default_rng(1)
    notice = "alpha beta gamma delta epsilon zeta"
    own = set(notice.split())
    templates = license_scan.Templates({}, {notice: "n"}, {b"alpha": 9, b"zeta": 1})
    for _ in range(300):
        words = rng.choice([*own, "x", "y"], rng.integers(1, 30)).tolist()
        hits = []
        for start, first in enumerate(words):
            # Every block of up to 9 words; most template words first, then the shortest.
            held, length = max((len(own & set(words[start : start + n])), -n) for n in range(1, 10))
            if first in own and held >= 5:
                hits.append(("n", False, start, -length, held / 6))
        assert templates.find([w.encode() for w in words]) == hits
    twice = templates.find(license_scan.words_of(f"{notice} {notice}"))
    assert {0, 6} <= {f[2] for f in twice if f[4] == 1}


def test_notices_with_added_words_and_long_license_texts_are_found():
    notice = next(t for t, label in license_scan.NOTICES.items() if label == "mit-notice").split()
    longer = " ".join([*notice[:12], *["added"] * 10, *notice[12:]])
    full = " ".join(f"clause{i} of" for i in range(500))
    templates = license_scan.Templates(license_scan.PHRASES, {**license_scan.NOTICES, full: "long"}, {})
    assert {(f[0], f[4]) for f in templates.find(license_scan.words_of(longer)) if f[2] == 0} == {("mit-notice", 1.0)}
    found = templates.find(license_scan.words_of(f"before {full} after"))
    assert {f[0] for f in found} == {"long"} and found[0][2:] == (1, 999, 1.0)


def slow_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_equals_the_definition():
    for text in filter(None, [*ODD_TEXTS[:7], "The cat sat on THE mat, Élan vital."]):
        assert simhash_dedup.simhash(text) % 2**64 == slow_simhash(text)


@pytest.mark.parametrize("crowded", [10, 10**9])
def test_near_links_connect_what_brute_force_connects(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash_dedup, "TREE_ROWS", 40 if crowded > 10 else 5)
    monkeypatch.setattr(simhash_dedup, "CROWDED_ROWS", crowded)
    rng = np.random.default_rng(2)
    prints = {int(x) for x in rng.integers(0, 2**62, 60)}
    for x in list(prints)[:6]:
        for _ in range(25):
            x ^= int(sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 5), replace=False)))
            prints.add(x)
    group = {p: p for p in prints}
    for a, b in sorted(combinations(sorted(prints), 2)):
        if (a ^ b).bit_count() <= 3 and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {p: new if g == old else g for p, g in group.items()}
    frame = spark.createDataFrame([(p,) for p in prints], "print bigint")
    roots = {r.node: r.root for r in components(simhash_dedup.near_links(frame)).collect()}
    assert {p: roots.get(p, p) for p in prints} == group


def test_near_fingerprints_share_a_key(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "CROWDED_ROWS", 0)
    rng = np.random.default_rng(9)
    for radius in (1, 2, 3):
        first = rng.integers(-(2**63), 2**63 - 1, 200).tolist()
        flips = [sum(1 << int(b) for b in rng.choice(64, radius, replace=False)) for _ in first]
        second = [int(np.uint64((x ^ f) % 2**64).view(np.int64)) for x, f in zip(first, flips)]
        keys = {}
        for r in simhash_dedup.block_keys(spark.createDataFrame([(p,) for p in first + second], "print bigint"), radius).collect():
            keys.setdefault(r.print, set()).add(r.key)
        assert all(keys[a] & keys[b] for a, b in zip(first, second))


def test_near_duplicates_keep_one_of_each_group(spark, docs):
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 0 in ids and ids <= set(range(len(ODD_TEXTS)))
    assert simhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_are_dropped_by_row(spark):
    one, two, three = ("".join(f"{word}{i} " for i in range(40)) for word in ("red", "green", "blue"))
    rows = [(5, one), (5, one), (1, two), (5, two), (None, two), (None, three), (None, three), (7, None), (7, None)]
    kept = simhash_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(5, one), (1, two), (None, three), (7, None)], key=str)


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), f"s{i % 4}" if i % 5 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    sizes = docs.select("doc_id", "source", source_mix.word_count(F.col("text")).alias("size"), source_mix.place().alias("place"))
    goals = {r.source: r for r in source_mix.targets(sizes).collect()}
    total = sum(r.source_size for r in goals.values())
    assert sum(r.target for r in goals.values()) == pytest.approx(1.5 * total)
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(source_mix.word_count(F.col("text"))).alias("n")).collect()}
    for source, goal in goals.items():
        assert goal.target <= 2 * goal.source_size + 1e-6
        assert abs(taken[source] - goal.target) <= 7
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2


def test_mix_of_odd_and_empty_tables(docs):
    assert source_mix.mixed_documents(docs).columns == docs.columns
    assert source_mix.mixed_documents(docs.limit(0)).count() == 0


def test_packing_places_every_token_once(spark, docs):
    public = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    pieces = packing.document_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    packed = packing.pack(pieces, partition_pieces=8).toPandas()
    for doc_id, own in packed.groupby("doc_id"):
        expected = len(public.encode(ODD_TEXTS[doc_id % len(ODD_TEXTS)] or "", add_special_tokens=False).ids) + 1
        assert own["length"].sum() == expected
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 2048
    assert packing.pack(pieces.limit(0)).count() == 0


def test_lower_bounds_never_exceed_a_packing():
    rng = np.random.default_rng(3)
    for most in (20, 50, 101):
        lengths = rng.integers(1, most, 60)
        made = packing.best_fit(lengths, 100)[0].max() + 1
        assert -(-lengths.sum() // 100) <= packing.least_sequences(lengths, 100) <= made
    assert packing.least_sequences(np.array([51, 51, 51]), 100) == 3


def test_languages_are_recognised_on_held_out_texts():
    rng = np.random.default_rng(4)
    sounds = {"aa": "aeiou", "bb": "bcdfg", "cc": "xyzáé"}
    make = lambda lang: " ".join("".join(rng.choice(list(sounds[lang]), 5)) for _ in range(30))
    langs = [lang for lang in sounds for _ in range(20)]
    model = language_id.train([make(x) for x in langs], langs, steps=60)
    found = language_id.probabilities(model, [make(x) for x in langs]).argmax(axis=1)
    assert np.mean([model.languages[i] == x for i, x in zip(found, langs)]) > 0.95


def test_rare_languages_are_learned(spark):
    rows = [(i, f"common words {i}", "common") for i in range(3000)] + [(None, f"rare {i}", f"rare{i}") for i in range(5)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), sample_rows=60)
    assert model.languages == ["common", *(f"rare{i}" for i in range(5))]


def test_language_of_odd_texts(docs):
    model = language_id.train(["aaa bbb", "ccc ddd"], ["x", "y"], steps=2)
    rows = docs.select("text", language_id.predict(model, F.col("text")).alias("p")).collect()
    for r in rows:
        assert (r.p.lang == "und") == (not any(map(str.isalpha, r.text or "")))
        assert 0 <= r.p.score <= 1
    empty = language_id.fit(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.p.lang for r in docs.select(language_id.predict(empty, F.col("text")).alias("p")).collect()} == {"und"}


def test_toxicity_finds_rare_words_in_long_held_out_texts(docs):
    rng = np.random.default_rng(5)
    plain = ["".join(rng.choice(list("aeiorst"), 5)) for _ in range(300)]

    def make(toxic):
        words = rng.choice(plain, rng.integers(20, 400)).tolist()
        for _ in range(3 * toxic):
            words.insert(rng.integers(len(words)), "zug" + rng.choice(["ba", "ko", "lum", "we"]))
        return " ".join(words)

    labels = [int(i % 4 == 0) for i in range(200)]
    model = toxicity.train([make(x) for x in labels], labels)
    found = toxicity.scores(model, [make(x) for x in labels]) >= 0.3
    assert np.mean(found == np.array(labels)) > 0.95
    scored = docs.select(toxicity.score(model, F.col("text")).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scored) and scored[0].s < 0.3
    assert toxicity.scores(toxicity.train([], []), ["any text", ""]).max() < 0.05
