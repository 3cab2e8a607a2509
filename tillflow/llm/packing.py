"""Packs token sequences of documents into as few fixed-length training sequences as possible.

Documents are tokenized once; only their piece lengths are packed.  Each
partition packs its pieces by best-fit decreasing and compares the number of
sequences with lower bounds from dual feasible functions.  Partitions that reach
their bound are finished.  The others keep their full sequences, exchange the
pieces of the rest and pack again.
"""

from __future__ import annotations

import base64
import os
import sys
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.tables import stored, table, text_slices

CAPACITY = 2048
PARTITION_PIECES = 50_000
PIECES = "array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>"
#: The vocabulary's special token.
END_MARK = "<|endoftext|>"
#: How byte-level BPE with this vocabulary parts a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def encoder(ranks_file: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, loaded once per Python process; the end mark takes the first free id."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_MARK: len(ranks)})


def token_ids(bpe: tiktoken.Encoding, text: str) -> bytes:
    """Ids of a whole text and the closing id 0, as little-endian unsigned 32-bit numbers.

    An end mark within the text is one token, as in the ``tokenizers`` library.
    """
    ids = array("I", bpe.encode(text, allowed_special="all"))
    ids.append(0)
    if sys.byteorder == "big":
        ids.byteswap()
    return ids.tobytes()


def cut(ids: bytes, capacity: int) -> list[tuple[int, int, int, int]]:
    """Pieces (number, start, length, crc32) of at most ``capacity`` ids; only the first may be shorter."""
    n = len(ids) // 4
    starts = [0, *range(n % capacity or capacity, n, capacity)]
    return [(i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(starts, [*starts[1:], n]))]


def token_pieces(text: Column, ranks_file: str, capacity: int = CAPACITY) -> Column:
    """The pieces of each text's ids, which end with id 0; a null text has only that."""

    @F.pandas_udf(PIECES)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = encoder(ranks_file)
        for batch in batches:
            yield pd.Series(
                [
                    [dict(zip(("piece", "start", "length", "ids_crc32"), p)) for p in cut(token_ids(bpe, t), capacity)]
                    for _, texts in text_slices(batch)
                    for t in texts
                ],
                dtype=object,
            )

    return pieces(text)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest first, each into the least room that holds it."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        if fits := rooms >> n:
            room = n + (fits & -fits).bit_length() - 1
            number = open_at[room].pop()
            if not open_at[room]:
                rooms ^= 1 << room
        else:
            room, number, made = capacity, made, made + 1
        sequence[i], offset[i] = number, capacity - room
        if left := room - n:
            open_at[left].append(number)
            rooms |= 1 << left
    return sequence, offset


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of these pieces can go below.

    Each dual feasible function maps lengths so that whatever fits into one
    sequence still sums to at most its capacity.  One family rounds pieces over
    ``capacity - e`` up to the capacity and drops those under ``e``; the other
    rounds lengths down to multiples of a fraction, and up where they are
    multiples already.
    """
    if not len(lengths):
        return 0
    amount = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    number, total = np.cumsum(amount), np.cumsum(amount * size)
    e = np.arange(capacity // 2 + 1)
    high = number[-1] - number[capacity - e]
    middle = total[capacity - e] - np.where(e > 0, total[e - 1], 0)
    best = int((-(-(high * capacity + middle) // capacity)).max())
    for k in range(1, 20):
        scaled = size * (k + 1)
        units = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int((amount * units).sum()) // (capacity * k)))
    return best


def partition_packer(capacity: int, numbered_from: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs one partition; ``open`` marks pieces to exchange because the partition misses its bound."""

    def packed(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=False, ignore_index=True)
        lengths = pieces["length"].to_numpy()
        sequence, offset = best_fit(lengths, capacity)
        made = int(sequence.max()) + 1
        pieces["sequence_id"] = numbered_from + (int(pieces["part"].iloc[0]) << 32) + sequence
        pieces["offset"] = offset
        filled = np.bincount(sequence, lengths, made)
        missed = made > least_sequences(lengths, capacity)
        pieces["open"] = (filled < capacity)[sequence] & (missed and not last)
        return pieces

    return packed


def pack(pieces: DataFrame, capacity: int = CAPACITY, partition_pieces: int = PARTITION_PIECES, rounds: int = 4) -> DataFrame:
    """Adds sequence_id and offset to pieces (doc_id, piece, start, length, ids_crc32).

    Every piece is placed exactly once and sequences have no holes; repeated
    rows are packed as often as they occur.  An empty input gives no rows.
    """
    left = pieces.withColumn("part", F.lit(0))
    schema = f"{_ddl(pieces)}, part int, sequence_id bigint, offset bigint, open boolean"
    done = None
    for turn in range(rounds):
        parts = -(-left.count() // partition_pieces)
        last = parts <= 1 or turn == rounds - 1
        dealt = left.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(turn)), F.lit(max(1, parts))).cast("int"))
        result = stored(dealt.groupBy("part").applyInPandas(partition_packer(capacity, turn << 56, last), schema), "packing")
        closed = result.where("not open").drop("part", "open")
        done = closed if done is None else done.unionByName(closed)
        if last:
            break
        left = result.where("open").select(*pieces.columns)
        if left.isEmpty():
            break
    return done


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def document_pieces(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of every document, tokenized once and kept."""
    return stored(docs.select("doc_id", F.inline(token_pieces(F.col("text"), ranks_file, capacity))), "pieces")


def pack_documents(spark: SparkSession, source: str, ranks_file: str | None = None) -> DataFrame:
    """Every document's pieces with the sequence and offset that they get."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(document_pieces(table(spark, source, "documents"), ranks_file))
