"""Spelling variants, token files and token alignment against brute force; all texts are made up for the tests."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillflow.llm import packing, spelling, token_alignment, token_files
from tillflow.llm.perfect_hash import PerfectHash

ODD_TEXTS = [None, "", " ", "a  b ", "\n\n", "日本 語 🙂", "x" * 5000, "one two three " * 900, "<|endoftext|> <s>", "a▁b"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if i % 11 == 5 else (i * 7) % 30 + 2**60, t, "clash") for i, t in enumerate(ODD_TEXTS * 3)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, part string")


@pytest.fixture(scope="module")
def files():
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))


def are_near(a, b):
    return any(a[:i] + a[i + 1 :] == b for i in range(len(a))) or any(
        a == b[:i] + b[i + 1 :] or (len(a) == len(b) and a != b and a[:i] + a[i + 1 :] == b[:i] + b[i + 1 :]) for i in range(len(b))
    )


@pytest.mark.parametrize("crowded", [5, 10**6])
def test_near_words_equal_brute_force(spark, crowded):
    rng = np.random.default_rng(1)
    words = sorted({"".join(rng.choice(list("aé"), rng.integers(4, 9))) for _ in range(150)})
    frame = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, n bigint")
    found = {(r.word, r.near) for r in spelling.near_words(frame, share_words=100, crowded=crowded).collect()}
    assert found == {(a, b) for a in words for b in words if are_near(a, b)}


def test_variants_lead_to_the_frequent_spelling(spark):
    texts = ["Mountain " * 400, "mountan " * 30 + "MOUNTN mountn montn", "mountain-mountan short words", None, ""] + ["Élan" * 3 + " x"] * 2
    found = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string"), least=5).collect()}
    assert (found["mountan"].form, found["mountan"].n, found["mountan"].form_n) == ("mountain", 31, 401)
    assert (found["mountn"].form, found["mountn"].root, found["mountn"].n_near) == ("mountan", "mountain", 1)
    assert found["mountain"].form is None and found["mountain"].root == "mountain" and found["ÉlanÉlanÉlan"].n == 2
    assert "montn" not in found and "short" not in found
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_rising_numbers_give_back_any_place():
    rng = np.random.default_rng(2)
    for numbers in ([], [0], [7, 7, 7], np.sort(rng.integers(0, 2**40, 2000)), np.cumsum(rng.integers(0, 3, 3000))):
        coded = token_files.RisingNumbers.of(numbers)
        assert coded.all().tolist() == list(numbers) == [coded[i] for i in range(len(coded))]


def test_token_files_hold_all_documents_in_order(spark, docs, files, scratch):
    public = Tokenizer.from_file(files[0].replace(".tiktoken", ".json"))
    written = token_files.write_corpus(docs, scratch, files[0], file_ids=3000, part_documents=7)
    expected, start = [], 0
    rows = [(r.doc_id, np.array([*public.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for r in docs.collect()]
    for doc_id, ids in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, np.frombuffer(r[1], "<u4").astype("<u2").tobytes())):
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(map(tuple, token_files.read_checksums(written).collect()), key=lambda r: r[1]) == expected
    assert written.count() > 1
    with token_files.TokenFile(written.orderBy("start").first().path) as tokens:
        for i in range(tokens.documents):
            ids = tokens.document(i).astype("<u4")
            assert (tokens.doc_id(i), len(ids), zlib.crc32(ids)) == (expected[i][0], *expected[i][2:])
    assert token_files.read_checksums(token_files.write_corpus(docs.limit(0), scratch, files[0])).count() == 0


def test_packed_ids_equal_the_public_tokenizer(files):
    public = Tokenizer.from_file(files[0].replace(".tiktoken", ".json"))
    for text in filter(None, ODD_TEXTS):
        ids = np.frombuffer(packing.token_ids(packing.encoder(files[0]), text), "<u4").tolist()
        assert ids == [*public.encode(text, add_special_tokens=False).ids, 0]


def test_perfect_hash_numbers_every_key_once():
    rng = np.random.default_rng(3)
    for size in (0, 1, 63, 5000):
        keys = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        numbers = PerfectHash.from_bytes(PerfectHash.of(keys).to_bytes())(keys)
        assert sorted(numbers.tolist()) == list(range(len(keys)))


def slow_alignment(text, bpe, model):
    """Groups and linked pairs of one text, found token by token."""
    a, b = bpe.encode_ordinary(f" {text}"), model.encode(text)
    ends = []
    for own in ([bpe.decode_single_token_bytes(i) for i in a], [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(model.id_to_piece, b)]):
        if b"".join(own) != f" {text}".encode():
            return None
        ends.append([sum(map(len, own[: i + 1])) for i in range(len(own))])
    spans = [list(zip([0, *own[:-1]], own)) for own in ends]
    links = [(x, y) for x, (s, e) in zip(a, spans[0]) for y, (t, f) in zip(b, spans[1]) if s < f and t < e]
    groups, first = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, own) if first <= s and e <= end) for ids, own in zip((a, b), spans)))
        first = end
    return len(a), len(b), groups, links


def test_alignment_equals_brute_force(spark, files, monkeypatch):
    monkeypatch.setattr(token_alignment, "SLICE_TOKENS", 50)
    texts = [*(t for t in ODD_TEXTS if not t or len(t) < 100), "The unbelievable  cats' 3.14\n\tran, ran!", "Großes Glück für alle", "The cat ran"]
    frame = spark.createDataFrame([(None if i == 1 else i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, a int")
    bpe, model = packing.encoder(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    slow = [slow_alignment(t, bpe, model) if t else None for t in texts]
    counts = Counter(pair for s in slow if s for pair in set(s[3]))
    most = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    expected = []
    for i, s in enumerate(slow):
        row = (0,) * 6 + ("",)
        if s:
            best = sum(counts[p] == most[p[0]] for p in s[3])
            row = (s[0], s[1], len(s[2]), len(s[3]), best, sum(counts[p] for p in s[3]), hashlib.sha256(";".join(s[2]).encode()).hexdigest())
        expected.append((None if i == 1 else i, *row))
    assert sorted(map(tuple, token_alignment.alignments(frame, *files).collect()), key=str) == sorted(expected, key=str)
    assert token_alignment.alignments(frame.limit(0), *files).count() == 0


def test_pair_counts_are_the_same_in_many_shares(spark, scratch):
    rows = [(a, b, a + b) for a in range(20) for b in range(a + 1)] * 3
    pairs = spark.createDataFrame(rows, "a bigint, b bigint, docs bigint")
    folder = f"{scratch}/counts"
    shares = token_alignment.write_pair_counts(pairs, folder, share_pairs=50, vector_rows=4)
    keys = np.array([a << 32 | b for a, b, _ in rows] + [5 << 32 | 19], np.uint64)
    counts, best = token_alignment.find_counts(folder, shares, keys)
    assert shares > 1 and counts.tolist() == [3 * n for *_, n in rows] + [0]
    assert best.tolist() == [a == b for a, b, _ in rows] + [False]
