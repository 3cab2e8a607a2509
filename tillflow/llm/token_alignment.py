"""Aligns the tokens of two tokenizers, and counts which of their tokens meet.

Tokens of both are linked where their bytes overlap.  Documents are tokenized
once.  A first pass over their ids finds every linked pair.  A minimal perfect
hash numbers the pairs, so their document counts are dense vectors, summed in a
tree.  A second pass aligns the documents again and looks each link's count up.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyarrow import fs, parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.packing import encoder
from tillflow.llm.perfect_hash import PerfectHash
from tillflow.llm.tables import stored, table, text_slices
from tillflow.session import new_run_dir

SPACE = "▁"
#: Pairs in one share of the counts, rows that one task turns into a vector, and vectors that one task sums.
SHARE_PAIRS = 200_000
VECTOR_ROWS = 1_000_000
FAN_IN = 16
#: Tokens that are aligned at once, and pairs that a task counts before it hands them on.
SLICE_TOKENS = 200_000
HELD_PAIRS = 500_000
DIGEST = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


class Tokenizers:
    """A byte-level BPE (A) and a SentencePiece model (B), which puts a space before each text."""

    def __init__(self, ranks_file: str, model_file: str):
        self.a = encoder(ranks_file)
        self.b = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.id_type = "<u2" if max(self.a.n_vocab, len(pieces)) <= 1 << 16 else "<u4"

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of each token of A and of B."""
        a = np.zeros(self.a.n_vocab, np.int64)
        for token in self.a.token_byte_values():
            a[self.a.encode_single_token(token)] = len(token)
        return a, np.array([len(x) for x in self.b_bytes])

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """Ids of A and of B; none for an empty text or where B's tokens don't give the text's bytes (A's always do)."""
        b = self.b.encode(text) if text else []
        if not b or b"".join(map(self.b_bytes.__getitem__, b)) != f" {text}".encode():
            return b"", b""
        return tuple(np.array(x, self.id_type).tobytes() for x in (self.a.encode_ordinary(f" {text}"), b))


@lru_cache(maxsize=1)
def tokenizers(ranks_file: str, model_file: str) -> Tokenizers:
    return Tokenizers(ranks_file, model_file)


def token_pairs(text: str, ranks_file: str, model_file: str):
    """Both tokenizers' ids of each text, as binary columns a and b."""

    @F.pandas_udf("a binary, b binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        both = tokenizers(ranks_file, model_file)
        for batch in batches:
            yield pd.DataFrame([both.encode(t) for _, texts in text_slices(batch) for t in texts], columns=["a", "b"])

    return encoded(text)


class Alignment:
    """Aligned tokens of many documents, one after the other.

    Every stretch of bytes between two token ends, of either tokenizer, is one
    link: the two tokens that it lies in overlap there and nowhere else.
    """

    def __init__(self, both: Tokenizers, a: list[bytes], b: list[bytes]):
        self.a, self.b = (np.frombuffer(b"".join(x), both.id_type).astype(np.int64) for x in (a, b))
        width = np.dtype(both.id_type).itemsize
        self.n_a, self.n_b = (np.array([len(x) // width for x in own], np.int64) for own in (a, b))
        ends = [np.cumsum(size[ids]) for size, ids in zip(both.lengths, (self.a, self.b))]
        marks = np.zeros((2, int(ends[0][-1]) + 1 if len(self.a) else 0), bool)
        for mark, end in zip(marks, ends):
            mark[end] = True
        stops = np.flatnonzero(marks.any(axis=0))
        a_ends, b_ends = marks[:, stops]
        #: Of each link: its tokens' places, and whether a group of tokens ends with it.
        self.at_a, self.at_b = np.cumsum(a_ends) - a_ends, np.cumsum(b_ends) - b_ends
        self.closes = a_ends & b_ends
        self.doc = np.repeat(np.arange(len(a)), self.n_a)[self.at_a]

    @property
    def pairs(self) -> np.ndarray:
        """The ids of each link, as ``a << 32 | b``."""
        return self.a[self.at_a] << 32 | self.b[self.at_b]

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.doc, values, len(self.n_a)).astype(np.int64)

    def group_digests(self, digits: np.ndarray) -> list[str]:
        """SHA-256 of each document's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        last_a, last_b = self.at_a[self.closes], self.at_b[self.closes]
        signs_a, signs_b = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        signs_a[last_a], signs_b[last_b] = 1, 2
        before_b = np.repeat(np.concatenate([[0], last_b + 1])[:-1], np.diff(last_a, prepend=-1))
        before_a = np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
        text = np.empty((len(self.a) + len(self.b), digits.shape[2]), np.uint8)
        text[np.arange(len(self.a)) + before_b] = digits[signs_a, self.a]
        text[np.arange(len(self.b)) + before_a] = digits[signs_b, self.b]
        used = text != 0
        ends = np.concatenate([[0], np.cumsum(used.sum(axis=1))])[np.cumsum(self.n_a + self.n_b)]
        written = memoryview(text[used])
        return [hashlib.sha256(written[a : b - 1]).hexdigest() if b > a else "" for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


def written_ids(ids: int) -> np.ndarray:
    """The decimal text of every id, followed by a comma, a bar and a semicolon; filled up with zeros."""
    width = len(str(ids)) + 1
    rows = "".join(f"{i}{sign}".ljust(width, "\0") for sign in ",|;" for i in range(ids))
    return np.frombuffer(rows.encode(), np.uint8).reshape(3, ids, width)


def aligned_slices(both: Tokenizers, batch: pd.DataFrame) -> Iterator[Alignment]:
    """Alignments of consecutive rows with about ``SLICE_TOKENS`` tokens each; a longer document is one of its own."""
    sizes = np.cumsum(batch["a"].str.len().to_numpy(np.int64)) // np.dtype(both.id_type).itemsize
    first = 0
    while first < len(batch):
        done = int(sizes[first - 1]) if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, done + SLICE_TOKENS, "right")))
        yield Alignment(both, batch["a"].iloc[first:last].tolist(), batch["b"].iloc[first:last].tolist())
        first = last


def linked_pairs(encoded: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """In how many documents a pair of ids is linked, as partial counts of every task: (a, b, docs)."""

    def merged(keys: list[np.ndarray], docs: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        found, place = np.unique(np.concatenate(keys), return_inverse=True)
        return [found], [np.bincount(place, np.concatenate(docs)).astype(np.int64)]

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = tokenizers(ranks_file, model_file)
        n_a, n_b = map(len, both.lengths)
        keys, docs = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for batch in batches:
            for part in aligned_slices(both, batch):
                link = (part.doc * n_a + part.a[part.at_a]) * n_b + part.b[part.at_b]
                found, times = np.unique(np.unique(link) % (n_a * n_b), return_counts=True)
                keys.append(found)
                docs.append(times)
                if sum(map(len, keys)) > HELD_PAIRS:
                    keys, docs = merged(keys, docs)
                    if len(keys[0]) > HELD_PAIRS // 2:
                        yield pd.DataFrame({"a": keys[0] // n_b, "b": keys[0] % n_b, "docs": docs[0]})
                        keys, docs = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        keys, docs = merged(keys, docs)
        yield pd.DataFrame({"a": keys[0] // n_b, "b": keys[0] % n_b, "docs": docs[0]})

    return encoded.select("a", "b").mapInPandas(pairs, "a bigint, b bigint, docs bigint")


def pair_keys(rows: pd.DataFrame) -> np.ndarray:
    return (rows["a"].to_numpy(np.int64) << 32 | rows["b"].to_numpy(np.int64)).view(np.uint64)


def hashed_share(pairs: pd.DataFrame) -> pd.DataFrame:
    """The perfect hash over a share's distinct pairs, and the pairs in its order."""
    keys = pair_keys(pairs)
    hash_ = PerfectHash.of(keys)
    ordered = np.empty_like(keys)
    ordered[hash_(keys)] = keys
    return pd.DataFrame({"share": [pairs["share"].iloc[0]], "hash": [hash_.to_bytes()], "keys": [ordered.tobytes()]})


def count_vector(part: pd.DataFrame, share: pd.DataFrame) -> pd.DataFrame:
    """One task's share of the counts as a vector indexed by the hash."""
    if part.empty:
        return pd.DataFrame({"share": [], "slice": [], "counts": []})
    numbers = PerfectHash.from_bytes(share["hash"].iloc[0])(pair_keys(part))
    counts = np.bincount(numbers, part["docs"].to_numpy(np.float64), len(share["keys"].iloc[0]) // 8)
    return pd.DataFrame({"share": [part["share"].iloc[0]], "slice": [part["slice"].iloc[0]], "counts": [counts.astype("<i8").tobytes()]})


def summed(vectors: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(v, "<i8") for v in vectors["counts"])
    return vectors.iloc[:1].assign(counts=[total.tobytes()])


def write_pair_counts(pairs: DataFrame, folder: str, share_pairs: int = SHARE_PAIRS, vector_rows: int = VECTOR_ROWS) -> int:
    """Sums partial counts (a, b, docs) and writes them by shares of the ids ``a``; gives the number of shares.

    A share holds all pairs of its ids, so it never exceeds ``share_pairs`` by much
    more than the other tokenizer has ids.
    """
    pairs = stored(pairs, "pairs")
    distinct = stored(pairs.select("a", "b").distinct(), "pairs")
    shares = max(1, -(-distinct.count() // share_pairs))
    slices = max(1, -(-pairs.count() // (shares * vector_rows)))
    share = (F.col("a") % shares).cast("int")
    hashes = stored(distinct.withColumn("share", share).groupBy("share").applyInPandas(hashed_share, "share int, hash binary, keys binary"), "pairs")
    every_slice = hashes.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    parts = pairs.withColumns({"share": share, "slice": F.pmod(F.xxhash64("b", "docs", "a"), F.lit(slices)).cast("int")})
    schema = "share int, slice int, counts binary"
    vectors = parts.groupBy("share", "slice").cogroup(every_slice.groupBy("share", "slice")).applyInPandas(count_vector, schema)
    while slices > 1:
        slices = -(-slices // FAN_IN)
        vectors = vectors.withColumn("slice", F.pmod("slice", F.lit(slices))).groupBy("share", "slice").applyInPandas(summed, schema)
    hashes.join(vectors.drop("slice"), "share").write.partitionBy("share").parquet(folder)
    return shares


class PairCounts:
    """One share of the written counts: documents of each pair, and whether no pair of its id ``a`` has more."""

    def __init__(self, folder: str, share: int):
        files, path = fs.FileSystem.from_uri(f"{folder}/share={share}")
        row = parquet.read_table(path, columns=["hash", "keys", "counts"], filesystem=files, partitioning=None).to_pylist()[0]
        self.hash = PerfectHash.from_bytes(row["hash"])
        self.keys, self.counts = np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["counts"], "<i8")
        ids, place = np.unique(self.keys >> np.uint64(32), return_inverse=True)
        most = np.zeros(len(ids), np.int64)
        np.maximum.at(most, place, self.counts)
        self.best = self.counts == most[place]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts and best marks; 0 and false for pairs that no counted document links."""
        number = self.hash(keys)
        known = (number >= 0) & (self.keys[number] == keys)
        return np.where(known, self.counts[number], 0), known & self.best[number]


@lru_cache(maxsize=40)
def pair_counts(folder: str, share: int) -> PairCounts:
    """A worker keeps 40 shares in memory, about 4 MB each."""
    return PairCounts(folder, share)


def find_counts(folder: str, shares: int, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts and best marks of pairs from all shares."""
    if shares == 1:
        return pair_counts(folder, 0).find(pairs)
    share = (pairs >> np.uint64(32)).astype(np.int64) % shares
    counts, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
    for own in np.unique(share).tolist():
        at = np.flatnonzero(share == own)
        counts[at], best[at] = pair_counts(folder, own).find(pairs[at])
    return counts, best


def digests(encoded: DataFrame, folder: str, shares: int, ranks_file: str, model_file: str) -> DataFrame:
    """The second pass: what each document's links add up to."""
    names = [field.split()[0] for field in DIGEST.split(", ")]

    @F.pandas_udf(DIGEST)
    def digest(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        both = tokenizers(ranks_file, model_file)
        digits = written_ids(max(map(len, both.lengths)))
        for a, b in batches:
            rows = []
            for part in aligned_slices(both, pd.DataFrame({"a": a, "b": b})):
                counts, best = find_counts(folder, shares, part.pairs.view(np.uint64))
                sums = map(part.per_document, (part.closes, np.ones(len(best)), best, counts))
                rows += zip(part.n_a.tolist(), part.n_b.tolist(), *(x.tolist() for x in sums), part.group_digests(digits))
            yield pd.DataFrame(rows, columns=names)

    return encoded.select("doc_id", digest("a", "b").alias("digest")).select("doc_id", "digest.*")


def alignments(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """How the tokens of both tokenizers align in every whole text, with corpus-wide counts of its links.

    Null and empty texts, and texts whose bytes a tokenizer changes, have no
    tokens: all numbers are 0 and the digest is empty.  Rows with one doc_id are
    separate documents.  An empty table gives no rows.
    """
    encoded = docs.select("doc_id", token_pairs("text", ranks_file, model_file).alias("ids")).select("doc_id", "ids.*")
    encoded = stored(encoded, "token-pairs")
    folder = new_run_dir(docs.sparkSession, "pair-counts")
    shares = write_pair_counts(linked_pairs(encoded, ranks_file, model_file), folder)
    return digests(encoded, folder, shares, ranks_file, model_file)


def align_documents(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Aligns a byte-level BPE with a SentencePiece BPE on every document; ``folder`` holds their files."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return alignments(table(spark, source, "documents"), *files)
