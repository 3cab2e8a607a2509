"""Near-duplicate documents by SimHash fingerprints, found with BK-trees.

Two fingerprints that differ in at most three of 64 bits agree on at least one
of four 16-bit blocks.  Fingerprints are therefore dealt out by every block's
value, crowded values more finely, and each share becomes a BK-tree whose edges carry the number of bits in
which child and parent differ.  A search follows only the edges that the radius
allows.  No fingerprint passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.components import components
from tillflow.llm.tables import stored, table, text_slices

SEED = 42
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SHARE_ROWS = 20_000
TREE_ROWS = 4096
#: From so many fingerprints on, finer keys cost less than searching one key's many trees.
CROWDED_ROWS = 8 * TREE_ROWS


def simhash(text: str, shingle: int = 3) -> int:
    """The fingerprint of a text as a signed 64-bit number; 0 without words.

    A bit is set if it is set in over half of the hashes of all word shingles,
    repeats included.  A text shorter than a shingle is one shingle.
    """
    words = text.encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    parts = map(line.__getitem__, map(slice, starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.dtype("<u8"), len(words) - width + 1)
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("bigint")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([simhash(t, shingle) for _, texts in text_slices(batch) for t in texts], dtype="int64")

    return prints(text)


class BKForest:
    """BK-trees over distinct fingerprints, one tree per group, searched many queries at a time."""

    def __init__(self, prints: np.ndarray, groups: np.ndarray):
        self.prints = prints
        order = np.argsort(groups, kind="stable")
        self.names, first = np.unique(groups[order], return_index=True)
        self.roots = order[first]
        left = np.setdiff1d(order, self.roots, assume_unique=True)
        parent = self.roots[np.searchsorted(self.names, groups[left])]
        edges, children = [], []
        while len(left):
            key = parent * 65 + np.bitwise_count(prints[left] ^ prints[parent])
            taken, first, inverse = np.unique(key, return_index=True, return_inverse=True)
            edges.append(taken)
            children.append(left[first])
            deeper = np.ones(len(left), bool)
            deeper[first] = False
            parent, left = left[first][inverse][deeper], left[deeper]
        self.edges = np.concatenate(edges) if edges else np.zeros(0, np.int64)
        order = np.argsort(self.edges)
        self.edges = self.edges[order]
        self.children = np.concatenate(children)[order] if children else np.zeros(0, np.int64)

    def within(self, queries: np.ndarray, groups: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions (query, fingerprint) at most ``radius`` bits apart, a level at a time."""
        at = np.searchsorted(self.names, groups)
        known = np.flatnonzero((at < len(self.names)) & (self.names[np.minimum(at, len(self.names) - 1)] == groups))
        query, node = known, self.roots[at[known]]
        while len(query):
            apart = np.bitwise_count(queries[query] ^ self.prints[node]).astype(np.int64)
            near = apart <= radius
            yield query[near], node[near]
            low = np.searchsorted(self.edges, node * 65 + np.maximum(apart - radius, 0))
            amount = np.searchsorted(self.edges, node * 65 + np.minimum(apart + radius, 64), "right") - low
            ahead = np.arange(amount.sum()) - np.repeat(np.cumsum(amount) - amount, amount)
            query, node = np.repeat(query, amount), self.children[np.repeat(low, amount) + ahead]


def _roots(size: int, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest position that each position reaches through the pairs."""
    root = np.arange(size)
    while True:
        before = root.copy()
        for a, b in pairs:
            least = np.minimum(root[a], root[b])
            np.minimum.at(root, root[a], least)
            np.minimum.at(root, root[b], least)
        root = root[root]
        if np.array_equal(before, root):
            return root


def share_links(radius: int, block: int = 1024):
    """Links of one share: every fingerprint with one that it reaches, not every pair."""

    def links(share: pd.DataFrame) -> pd.DataFrame:
        prints = share["print"].to_numpy(np.int64).view(np.uint64)
        groups = share["tree"].to_numpy()
        stored_here = share["own"].to_numpy()
        members = np.flatnonzero(stored_here)
        forest = BKForest(prints[members], groups[members])
        pairs = []
        for start in range(0, len(prints), block):
            ask = slice(start, start + block)
            for query, found in forest.within(prints[ask], groups[ask], radius):
                query, found = query + start, members[found]
                apart = query != found
                pairs.append((query[apart], found[apart]))
        root = _roots(len(prints), pairs)
        linked = np.flatnonzero(root != np.arange(len(prints)))
        ends = share["print"].to_numpy()
        return pd.DataFrame({"a": ends[linked], "b": ends[root[linked]]})

    return links


def block_keys(prints: DataFrame, radius: int) -> DataFrame:
    """Rows (print, key) such that fingerprints within ``radius`` bits share a key.

    A key is the value of one of ``radius + 1`` blocks.  Where very many
    fingerprints have it, their other bits are parted into blocks in the same
    way, since they too can differ in no more than ``radius`` places.
    """
    blocks, width = radius + 1, 64 // (radius + 1)
    finer = (64 - width) // blocks

    def turned(bits: int) -> Column:
        return F.shiftrightunsigned("print", bits % 64).bitwiseOR(F.shiftleft("print", -bits % 64))

    keys = (
        F.struct((F.shiftrightunsigned("print", i * width).bitwiseAND((1 << width) - 1) * blocks + i).alias("key"), turned((i + 1) * width).alias("rest"))
        for i in range(blocks)
    )
    dealt = prints.select("print", F.inline(F.array(*keys)))
    crowded = dealt.groupBy("key").count().where(F.col("count") > CROWDED_ROWS).select("key", F.lit(True).alias("crowded"))
    parts = (F.shiftrightunsigned("rest", j * finer).bitwiseAND((1 << finer) - 1) for j in range(blocks))
    both = F.array(*(F.xxhash64("key", F.lit(j), part) for j, part in enumerate(parts)))
    marked = dealt.join(stored(crowded, "simhash-crowded"), "key", "left")
    return marked.select("print", F.explode(F.when(F.col("crowded"), both).otherwise(F.array("key"))).alias("key"))


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints (column print) within ``radius`` bits.

    A key that very many fingerprints have is searched as several trees, each
    of bounded size, so no share outgrows a task.
    """
    dealt = block_keys(prints, radius)
    often = stored(dealt.groupBy("key").count().where(F.col("count") > TREE_ROWS), "simhash-frequent")
    trees = F.coalesce(F.ceil(F.col("count") / TREE_ROWS), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("trees")).cast("int")
    asked = (
        dealt.join(often, "key", "left")
        .select("print", "key", trees.alias("trees"))
        .select("print", "key", own.alias("at"), F.explode(F.sequence(own, F.col("trees") - 1)).alias("part"))
    )
    shares = max(1, dealt.count() // SHARE_ROWS)
    alone = F.col("part") + F.col("at") > 0
    share = F.when(alone, F.xxhash64("key", "part")).otherwise(F.pmod(F.xxhash64("key"), F.lit(shares)))
    rows = asked.select("print", F.xxhash64("key", "part").alias("tree"), (F.col("at") == F.col("part")).alias("own"), share.alias("share"))
    return rows.groupBy("share").applyInPandas(share_links(radius), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Every document's fingerprint and component: (doc_id, print, component_id).

    Documents without words, null texts included, have fingerprint 0 and are
    linked like any others.  A component is named by its smallest doc_id; rows
    with a null id take part but never name one.
    """
    rows = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")), "simhash")
    distinct = stored(rows.groupBy("print").agg(F.min("doc_id").alias("least")), "simhash-distinct")
    roots = components(near_links(distinct, radius))
    placed = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root")
    )
    names = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = stored(placed.join(names, "root").select("print", "component_id"), "simhash-components")
    return rows.join(named, "print").select("doc_id", "print", "component_id")


def find_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """The fingerprint, in hexadecimal, and the component of every document."""
    found = near_duplicates(table(spark, source, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each component, the one with the smallest id; rows without an id come last.

    Ids may repeat, so every row gets a key of its own, which is written down
    because it could differ when computed again.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "simhash-rows")
    place = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), "row")
    found = near_duplicates(rows.select(place.alias("doc_id"), F.col("doc.text").alias("text")))
    later = found.where("doc_id.row <> component_id.row").select("doc_id.row")
    return rows.join(stored(later, "simhash-dropped"), "row", "left_anti").select("doc.*")
