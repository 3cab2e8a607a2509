"""Token ids of a corpus in binary files that give any document by its place.

A file holds the ids of its documents one after another.  Where each document
ends, and which id it has, are two rising sequences in Elias-Fano form: the low
bits of each number stand in a packed array, the high bits as gaps in a bit
string, in about two bits a number plus the low bits.  Positions of every 256th
number let a reader select one without decoding the rest.

Layout, all numbers little-endian: the header (``HEADER``), the ids, the ends of
the documents, their doc_ids less the smallest.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.packing import encoder, token_ids
from tillflow.llm.tables import stored, table, text_slices
from tillflow.session import new_run_dir, python_partitions

#: Mark, bytes of an id, documents, documents without a doc_id (they stand first), ids, smallest doc_id.
HEADER = struct.Struct("<4sIQQQq")
MARK = b"TOKF"
SAMPLE = 256
FILE_IDS = 16_000_000
PART_DOCUMENTS = 10_000
MOST_PARTS = 10_000
MANIFEST = "part int, number int, path string, documents bigint, ids bigint"


class RisingNumbers:
    """Non-negative numbers that never fall, in Elias-Fano form."""

    FIELDS = struct.Struct("<QBQ")

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def of(cls, numbers: np.ndarray) -> RisingNumbers:
        numbers = np.asarray(numbers, np.uint64)
        count = len(numbers)
        most = int(numbers[-1]) if count else 0
        low_bits = max(0, (most // max(1, count)).bit_length() - 1)
        bits = numbers[:, None] >> np.arange(low_bits, dtype=np.uint64) & np.uint64(1)
        places = (numbers >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(places[-1]) + 1 if count else 0, bool)
        high[places] = True
        packed = (np.packbits(x, bitorder="little") for x in (bits.astype(bool).ravel(), high))
        return cls(count, low_bits, *packed, places[::SAMPLE].astype(np.uint32))

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, i: int) -> int:
        """The i-th number: the bit string is read from the last sampled position on."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        at = int(self.samples[i // SAMPLE])
        ones, start = i % SAMPLE, at // 8
        while True:
            set_bits = np.flatnonzero(np.unpackbits(self.high[start : start + SAMPLE], bitorder="little")) + 8 * start
            set_bits = set_bits[set_bits >= at]
            if ones < len(set_bits):
                break
            ones, start = ones - len(set_bits), start + SAMPLE
        first = i * self.low_bits
        piece = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8].tobytes(), "little")
        low = piece >> first % 8 & (1 << self.low_bits) - 1
        return int(set_bits[ones]) - i << self.low_bits | low

    def all(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        bits = np.unpackbits(self.low, bitorder="little")[: self.count * self.low_bits].reshape(self.count, self.low_bits)
        low = bits.astype(np.int64) @ (np.int64(1) << np.arange(self.low_bits, dtype=np.int64))
        return (places - np.arange(self.count) << self.low_bits) + low

    def to_bytes(self) -> bytes:
        return self.FIELDS.pack(self.count, self.low_bits, len(self.high)) + self.samples.astype("<u4").tobytes() + self.high.tobytes() + self.low.tobytes()

    @classmethod
    def read(cls, file) -> RisingNumbers:
        count, low_bits, high = cls.FIELDS.unpack(file.read(cls.FIELDS.size))
        samples = np.frombuffer(file.read(4 * -(-count // SAMPLE)), "<u4")
        upper = np.frombuffer(file.read(high), np.uint8)
        return cls(count, low_bits, np.frombuffer(file.read(-(-count * low_bits // 8)), np.uint8), upper, samples)


def write_file(path: str, doc_ids: list[int | None], lengths: list[int], ids: list[bytes], width: int) -> None:
    """Writes documents in ascending doc_id order, those without one first."""
    known = [i for i in doc_ids if i is not None]
    least = min(known, default=0)
    files, name = fs.FileSystem.from_uri(path)
    files.create_dir(os.path.dirname(name))
    with files.open_output_stream(name) as out:
        out.write(HEADER.pack(MARK, width, len(doc_ids), len(doc_ids) - len(known), sum(lengths), least))
        for part in ids:
            out.write(part)
        out.write(RisingNumbers.of(np.cumsum(lengths, dtype=np.uint64)).to_bytes())
        out.write(RisingNumbers.of(np.array([i - least for i in known], np.uint64)).to_bytes())


class TokenFile:
    """Gives the documents of one file by their place in it."""

    def __init__(self, path: str):
        files, name = fs.FileSystem.from_uri(path)
        self.file = files.open_input_file(name)
        mark, self.width, self.documents, self.unnamed, self.size, self.least = HEADER.unpack(self.file.read(HEADER.size))
        if mark != MARK:
            raise ValueError(f"no token file: {path}")
        self.file.seek(HEADER.size + self.size * self.width)
        self.ends = RisingNumbers.read(self.file)
        self.names = RisingNumbers.read(self.file)

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *error) -> None:
        self.file.close()

    def ids(self, start: int, end: int) -> np.ndarray:
        self.file.seek(HEADER.size + start * self.width)
        return np.frombuffer(self.file.read((end - start) * self.width), f"<u{self.width}")

    def document(self, i: int) -> np.ndarray:
        """The ids of the i-th document."""
        return self.ids(self.ends[i - 1] if i else 0, self.ends[i])

    def doc_id(self, i: int) -> int | None:
        return None if i < self.unnamed else self.least + self.names[i - self.unnamed]

    def checksums(self, at_once: int = 4_000_000) -> pd.DataFrame:
        """Per document its doc_id, first id's place, number of ids and their crc32 as 32-bit numbers."""
        ends = self.ends.all()
        starts = np.concatenate([[0], ends[:-1]])
        sums: list[int] = []
        while len(sums) < len(ends):
            first = len(sums)
            last = max(first + 1, int(np.searchsorted(ends, starts[first] + at_once, "right")))
            block = self.ids(int(starts[first]), int(ends[last - 1])).astype("<u4")
            cuts = (starts[first:last] - starts[first]).tolist(), (ends[first:last] - starts[first]).tolist()
            sums += [zlib.crc32(block[a:b]) for a, b in zip(*cuts)]
        names = [None] * self.unnamed + (self.names.all() + self.least).tolist()
        return pd.DataFrame({"doc_id": pd.array(names, "Int64"), "start": starts, "n_tokens": ends - starts, "ids_crc32": sums})


def part_bounds(docs: DataFrame, documents: int = PART_DOCUMENTS) -> np.ndarray:
    """doc_ids that part the table into ranges of about so many documents."""
    parts = min(MOST_PARTS, -(-docs.count() // documents))
    if parts < 2:
        return np.empty(0, np.int64)
    shares = [i / parts for i in range(1, parts)]
    return np.unique(np.array(docs.approxQuantile("doc_id", shares, 0.1 / parts), np.int64))


def tokenized(docs: DataFrame, ranks_file: str, bounds: np.ndarray, width: int) -> DataFrame:
    """Each document's range, whether it has a doc_id, that or 0, and its ids, which end with id 0."""

    @F.pandas_udf("part int, ids binary")
    def ids(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        bpe = encoder(ranks_file)
        for texts, doc_ids in batches:
            parts = np.searchsorted(bounds, doc_ids.to_numpy(np.int64), "right")
            found = [np.frombuffer(token_ids(bpe, t), "<u4").astype(f"<u{width}").tobytes() for _, part in text_slices(texts) for t in part]
            yield pd.DataFrame({"part": parts.astype(np.int32), "ids": found})

    doc_id, named = F.coalesce("doc_id", F.lit(0)), F.col("doc_id").isNotNull()
    first = F.lit(-(2**63)).cast("bigint")
    return docs.select(named.alias("named"), doc_id.alias("doc_id"), ids("text", F.coalesce("doc_id", first)).alias("t")).select("t.part", "named", "doc_id", "t.ids")


def file_writer(folder: str, width: int, file_ids: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Writes sorted documents of whole ranges; gives one row for each finished file.

    Every attempt of a task writes files of its own, and only those of the attempt
    that succeeds are listed.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        attempt = f"{TaskContext.get().partitionId()}-{uuid.uuid4().hex[:12]}"
        part, number, made = None, 0, 0
        held: tuple[list, list, list] = ([], [], [])

        def finished() -> pd.DataFrame:
            nonlocal held, number, made
            path = f"{folder}/{attempt}-{made}.tokens"
            write_file(path, *held, width)
            row = (part, number, path, len(held[0]), sum(held[1]))
            held, number, made = ([], [], []), number + 1, made + 1
            return pd.DataFrame([row], columns=["part", "number", "path", "documents", "ids"])

        size = 0
        for batch in batches:
            doc_ids = [i if named else None for named, i in zip(batch["named"], batch["doc_id"].tolist())]
            for own, doc_id, ids in zip(batch["part"], doc_ids, batch["ids"]):
                if held[0] and (own != part or size >= file_ids):
                    yield finished()
                    size = 0
                if own != part:
                    part, number = own, 0
                for column, value in zip(held, (doc_id, len(ids) // width, ids)):
                    column.append(value)
                size += len(ids) // width
        if held[0]:
            yield finished()

    return write


def write_corpus(docs: DataFrame, folder: str, ranks_file: str, file_ids: int = FILE_IDS, part_documents: int = PART_DOCUMENTS) -> DataFrame:
    """Writes the ids of all documents in ascending doc_id order: one row per file, with the ids before it.

    Ranges of doc_ids are written side by side.  A file ends once it has
    ``file_ids`` ids, so only a longer document makes a larger one.  Null texts
    count as empty and rows without a doc_id come first; repeated rows are all
    kept.  An empty table writes no file.
    """
    width = 2 if encoder(ranks_file).n_vocab <= 1 << 16 else 4
    docs = docs.select("doc_id", "text")
    bounds = part_bounds(docs, part_documents)
    ids = tokenized(docs, ranks_file, bounds, width)
    ranges = ids.repartition(len(bounds) + 1, "part").sortWithinPartitions("part", "named", "doc_id", "ids")
    files = stored(ranges.mapInPandas(file_writer(folder, width, file_ids), MANIFEST), "token-files")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_checksums(files: DataFrame) -> DataFrame:
    """What the files hold, one row per document: doc_id, start in the whole corpus, n_tokens, ids_crc32."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                with TokenFile(path) as tokens:
                    found = tokens.checksums()
                found["start"] += start
                yield found

    spread = files.repartition(python_partitions(files.sparkSession))
    return spread.mapInPandas(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def write_and_read(spark: SparkSession, source: str, ranks_file: str | None = None) -> DataFrame:
    """Writes all documents as token files and gives each one's place and checksum as read back."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return read_checksums(write_corpus(table(spark, source, "documents"), new_run_dir(spark, "corpus-ids"), ranks_file))
