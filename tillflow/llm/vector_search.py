"""Searching vectors in shares of bounded size, for indexes that decide which shares a query visits."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.tables import stored

PACKED = "query_id bigint, ids array<bigint>, scores array<double>"
QUERY_BLOCK = 50_000


def usable(vectors: DataFrame, key: str, vector: str, zero: bool = True) -> DataFrame:
    """Rows (id, v) whose vector has only finite components; ``zero`` says whether zero vectors count.

    Vectors of another length than most cannot be compared and take no part.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    rows = rows.where("id is not null and size(v) > 0").where(finite)
    if not zero:
        rows = rows.where(F.exists("v", lambda x: x != 0))
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (length.n if length else 0))


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def share_rows(rows: int) -> int:
    """Vectors per share: few shares for small tables, at most 65,536 vectors in each."""
    return min(65_536, max(512, rows // 32))


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that gives all the squared length ``longest``.

    Among them, the nearest to a query (whose extra component is 0) is the one
    with the largest inner product.
    """
    rest = np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))
    return np.concatenate([vectors, rest[:, None]], axis=1)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k ids with the highest scores, ties to smaller ids; a repeated id counts once."""
    taken = k
    while True:
        near = np.arange(len(scores))
        if len(scores) > 4 * taken:
            near = np.flatnonzero(scores >= np.partition(scores, len(scores) - taken)[len(scores) - taken])
        near = near[np.lexsort((ids[near], -scores[near]))]
        first = np.sort(np.unique(ids[near], return_index=True)[1])[:k]
        if len(first) == k or len(near) == len(scores):
            return near[first]
        taken *= 4


def dealt(shares: DataFrame, visits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Share rows and visits with the piece and block in which they meet.

    A part is copied once for every QUERY_BLOCK queries that visit it, and not at
    all without any, so the rows sent grow with the visits and not with their square.
    """
    pieces = shares.groupBy("part").agg((F.max("piece") + 1).alias("pieces"))
    blocks = visits.groupBy("part").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("blocks"))
    met = F.broadcast(stored(pieces.join(blocks, "part"), "search-blocks"))
    left = shares.join(met, "part").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    right = (
        visits.join(met, "part")
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .withColumn("block", F.pmod(F.xxhash64("query_id"), "blocks").cast("int"))
    )
    return tuple(side.drop("pieces", "blocks") for side in (left, right))


def search(shares: DataFrame, visits: DataFrame, scan: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], name: str) -> DataFrame:
    """Runs ``scan(share, queries)`` for every share that queries visit.

    ``shares`` has id, v, part, piece; ``visits`` has query_id, part and what the
    scan needs.  Large parts are cut into pieces and many queries into blocks,
    so neither side of a task grows with the data.
    """
    left, right = dealt(shares, visits)
    keys = ["part", "piece", "block"]

    def scanned(share: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if share.empty or queries.empty:
            return packed([])
        return scan(share, queries)

    return stored(left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(scanned, PACKED), name)


def in_pieces(rows: DataFrame, counts: dict[int, int], size: int) -> DataFrame:
    """Adds ``piece``, so that no (part, piece) has many more than ``size`` rows; ``counts`` is per part."""
    pieces = F.array(*(F.lit(-(-counts.get(p, 0) // size) or 1) for p in range(max(counts, default=0) + 1)))
    return rows.withColumn("piece", F.pmod(F.xxhash64("id"), F.element_at(pieces, F.col("part") + 1)).cast("int"))


def ranked(found: DataFrame, k: int, score_type: str) -> DataFrame:
    """The k best ids of what all shares found, each with its best score: (query_id, rank, vec_id, score)."""
    groups = max(1, found.count() // 20_000)

    def merge(own: pd.DataFrame) -> pd.DataFrame:
        sizes = own["ids"].map(len).to_numpy()
        query = np.repeat(own["query_id"].to_numpy(), sizes)
        ids = np.concatenate(own["ids"].to_numpy()).astype(np.int64)
        scores = np.concatenate(own["scores"].to_numpy())
        order = np.lexsort((-scores, ids, query))
        query, ids, scores = query[order], ids[order], scores[order]
        again = np.zeros(len(ids), bool)
        again[1:] = (query[1:] == query[:-1]) & (ids[1:] == ids[:-1])
        query, ids, scores = query[~again], ids[~again], scores[~again]
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        first = np.flatnonzero(np.append(True, query[1:] != query[:-1]))
        rank = np.arange(len(query)) - np.repeat(first, np.diff(np.append(first, len(query)))) + 1
        top = rank <= k
        return pd.DataFrame({"query_id": query[top], "rank": rank[top], "vec_id": ids[top], "score": scores[top]})

    dealt = found.where(F.size("ids") > 0).groupBy(F.pmod(F.xxhash64("query_id"), F.lit(groups)))
    out = dealt.applyInPandas(merge, "query_id bigint, rank int, vec_id bigint, score double")
    return out.withColumn("score", F.col("score").cast(score_type))


def packed(rows: list[tuple[int, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["query_id", "ids", "scores"], dtype=object).astype({"query_id": "int64"})


def every(key: Column, step: int) -> Column:
    """True for ids that ``step`` divides."""
    return F.pmod(key, F.lit(step)) == 0
