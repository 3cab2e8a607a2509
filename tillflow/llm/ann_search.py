"""Approximate nearest neighbours by balanced posting lists.

Vectors are kept in lists around centroids that come from always splitting the
largest cluster, so lists are even.  A vector near a boundary stands in several
lists.  A query finds its nearest centroids in an in-memory neighbour graph and
reads the lists whose distance is within a ratio of the nearest one.  The ratio
comes from the true neighbours of some queries among all rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.exact_search import distances
from tillflow.llm.tables import hash_sample, stored, table
from tillflow.llm.vector_search import PACKED, best, every, in_pieces, lifted, matrix, packed, ranked, search, share_rows, usable

SAMPLE_ROWS = 20_000
MOST_LISTS = 4096
COPIES = 3
BOUNDARY = 1.1
GRAPH_LINKS = 16
ENTRIES = 64
BEAM = 128
MEASURED_QUERIES = 200
COVERED = 0.97
CLOSEST = 1e-9  # distance below which a query counts as standing on a centroid


class ListIndex:
    """Centroids with their neighbour graph, and the distance ratio up to which a query reads lists."""

    def __init__(self, sample: np.ndarray, longest: float, lists: int, seed: int = 3):
        self.longest = longest
        self.ratio = float("inf")
        self.centroids = even_centroids(lifted(sample, longest), lists, np.random.default_rng(seed))
        apart = distances(self.centroids, self.centroids)
        self.links = connected_links(apart)
        self.entries = far_apart(apart, ENTRIES)

    def lists_of(self, points: np.ndarray) -> list[np.ndarray]:
        """The lists that hold each point: the nearest, and others hardly farther."""
        apart = distances(points, self.centroids)
        near = np.argsort(apart, axis=1)[:, :COPIES]
        far = np.take_along_axis(apart, near, axis=1)
        return [n[f <= BOUNDARY * f[0]] for n, f in zip(near, far)]

    def nearest_lists(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All lists found within the ratio, the BEAM nearest at least, and their distances, by best-first search in the graph."""

        def away(which: np.ndarray) -> list[float]:
            return np.sqrt(((self.centroids[which] - query) ** 2).sum(axis=1)).tolist()

        seen = np.zeros(len(self.centroids), bool)
        seen[self.entries] = True
        ahead = list(zip(away(self.entries), self.entries.tolist()))
        heapq.heapify(ahead)
        kept = [(-d, i) for d, i in ahead]  # never more entries than BEAM
        heapq.heapify(kept)
        found = sorted(ahead)
        closest = found[0][0]
        while ahead:
            d, at = heapq.heappop(ahead)
            if len(kept) >= BEAM and d > max(-kept[0][0], self.ratio * max(closest, CLOSEST)):
                break
            fresh = self.links[at][~seen[self.links[at]]]
            seen[fresh] = True
            for d, i in zip(away(fresh), fresh.tolist()):
                closest = min(closest, d)
                found.append((d, i))
                heapq.heappush(ahead, (d, i))
                (heapq.heappush if len(kept) < BEAM else heapq.heappushpop)(kept, (-d, i))
        found.sort()
        return np.array([i for _, i in found]), np.array([d for d, _ in found])

    def visits(self, query: np.ndarray) -> np.ndarray:
        lists, apart = self.nearest_lists(np.append(query, 0.0))
        return lists[apart <= self.ratio * max(apart[0], CLOSEST)]

    def measure(self, queries: dict[int, np.ndarray], neighbours: list[tuple[int, list[int]]], covered: float = COVERED) -> None:
        """Sets the ratio at which queries reach the given share of their neighbours, told as (query, lists that hold it)."""
        if not neighbours:
            return
        points = np.stack([np.append(q, 0.0) for q in queries.values()])
        apart = distances(points, self.centroids)
        apart /= np.maximum(apart.min(axis=1, keepdims=True), CLOSEST)
        row = {query: i for i, query in enumerate(queries)}
        self.ratio = float(np.quantile([apart[row[query], held].min() for query, held in neighbours], covered)) * (1 + 1e-9)


def connected_links(apart: np.ndarray) -> list[np.ndarray]:
    """Each centroid's nearest ones, in both directions.

    A centroid that is near no other would be out of reach, so each is also
    linked with the nearest one before it, which joins all of them.
    """
    near = np.argsort(apart, axis=1)[:, 1 : GRAPH_LINKS + 1]
    linked = [set(own.tolist()) for own in near]
    for i, own in enumerate(near):
        for j in (*own.tolist(), *([int(apart[i, :i].argmin())] if i else [])):
            linked[i].add(j)
            linked[j].add(i)
    return [np.array(sorted(own - {i}), dtype=int) for i, own in enumerate(linked)]


def far_apart(apart: np.ndarray, number: int) -> np.ndarray:
    """Up to ``number`` points, each the farthest from those before it, so that every region has one."""
    chosen, nearest = [0], apart[0]
    while len(chosen) < min(number, len(apart)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, apart[chosen[-1]])
    return np.unique(chosen)


def even_centroids(points: np.ndarray, lists: int, rng: np.random.Generator) -> np.ndarray:
    """Splits the largest cluster in two halves, over and over."""
    heap = [(-len(points), 0, np.arange(len(points)))]
    while len(heap) < lists and -heap[0][0] > 1:
        _, _, own = heapq.heappop(heap)
        axis = points[own[rng.integers(len(own))]] - points[own].mean(axis=0)
        for _ in range(4):
            along = points[own] @ axis
            upper = along > np.median(along)
            if not 0 < upper.sum() < len(own):
                upper = np.arange(len(own)) % 2 == 0
            axis = points[own[upper]].mean(axis=0) - points[own[~upper]].mean(axis=0)
        for half in (own[upper], own[~upper]):
            heapq.heappush(heap, (-len(half), int(half[0]), half))
    return np.stack([points[own].mean(axis=0) for _, _, own in heap])


def true_neighbours(vectors: DataFrame, queries: dict[int, np.ndarray], k: int) -> DataFrame:
    """The k nearest of a few queries, compared with every row."""
    asked = np.stack(list(queries.values()))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {query: (np.empty(0, np.int64), np.empty(0)) for query in queries}
        for batch in batches:
            ids = batch["id"].to_numpy()
            for query, scores in zip(queries, asked @ matrix(batch["v"]).T):
                other = ids != query
                seen = [np.concatenate(pair) for pair in zip(found[query], (ids[other], scores[other]))]
                top = best(seen[1], seen[0], k)
                found[query] = seen[0][top], seen[1][top]
        yield packed([(query, *own) for query, own in found.items()])

    return ranked(stored(vectors.mapInPandas(scan, PACKED), "ann-true"), k, "double")


def one_per_id(rows: DataFrame, number: int) -> dict[int, np.ndarray]:
    """About ``number`` rows as vectors by id, the same on every run."""
    single = hash_sample(rows, "id", number).groupBy("id").agg(F.min("v").alias("v"))
    return {r.id: np.array(r.v) for r in single.orderBy("id").collect()}


def nearest(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """The k nearest found of every query row among all other rows, by largest inner product.

    ``vectors`` has id and v.  Every row is indexed; only the centroids come from
    a sample of SAMPLE_ROWS rows, and how many lists a query reads from the true
    neighbours of MEASURED_QUERIES queries.  Without two usable vectors there are no rows.
    """
    vectors = stored(vectors, "ann-vectors")
    rows = vectors.count()
    if not rows:
        return ranked(vectors.sparkSession.createDataFrame([], "query_id bigint, ids array<bigint>, scores array<double>"), k, "double")
    longest = vectors.agg(F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    sample = list(one_per_id(vectors, SAMPLE_ROWS).values()) or [vectors.first().v]
    size = share_rows(rows)
    index = ListIndex(np.array(sample), longest, min(MOST_LISTS, max(1, rows // size)))

    @F.pandas_udf("array<int>")
    def holding(v: pd.Series) -> pd.Series:
        return pd.Series([own.tolist() for own in index.lists_of(lifted(matrix(v), index.longest))])

    def scan(share: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        ids, held = share["id"].to_numpy(), matrix(share["v"])
        out = []
        for start in range(0, len(asked), 256):
            block = asked.iloc[start : start + 256]
            for own, scores in zip(block["query_id"], matrix(block["q"]) @ held.T):
                other = ids != own
                top = best(scores[other], ids[other], k)
                out.append((own, ids[other][top], scores[other][top]))
        return packed(out)

    listed = stored(vectors.withColumn("part", F.explode(holding("v"))), "ann-lists")
    sizes = {r.part: r["count"] for r in listed.groupBy("part").count().collect()}
    measured = one_per_id(vectors.where(queries), MEASURED_QUERIES)
    if measured:
        true = F.broadcast(true_neighbours(vectors, measured, k))
        held = true.join(listed, true.vec_id == listed.id).groupBy("query_id", "vec_id").agg(F.collect_set("part").alias("parts"))
        index.measure(measured, [(r.query_id, r.parts) for r in held.collect()])

    @F.pandas_udf("array<int>")
    def reading(q: pd.Series) -> pd.Series:
        return pd.Series([index.visits(own).tolist() for own in matrix(q)])

    asked = vectors.where(queries).select(F.col("id").alias("query_id"), F.col("v").alias("q"))
    found = search(in_pieces(listed, sizes, 2 * size), asked.withColumn("part", F.explode(reading("q"))), scan, "ann-found")
    return ranked(found, k, "double")


def search_neighbours(spark: SparkSession, source: str, every_nth: int = 20, k: int = 20) -> DataFrame:
    """The 20 nearest embeddings found for every 20th one; zero vectors take no part."""
    rows = usable(table(spark, source, "embeddings"), "vec_id", "embedding", zero=False)
    return nearest(rows, every(F.col("id"), every_nth), k)
