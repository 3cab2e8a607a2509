"""Exact search for the largest inner products with an M-tree over all vectors.

With one more component per vector, the largest inner product is the smallest
distance, so a metric tree applies.  The root page holds routing vectors with
covering radii.  Below each lie shares of the data, in which a task builds the
lower pages.  A query first searches the subtree nearest to it.  Its k-th best
distance then tells which other subtrees can still hold anything better, and
stored distances to parents spare most of the remaining computations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.tables import hash_sample, stored, table
from tillflow.llm.vector_search import best, every, in_pieces, lifted, matrix, packed, ranked, search, share_rows, usable

ROOT_ENTRIES = 1024
PAGE_ENTRIES = 64


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(square, 0))


@dataclass
class Root:
    """Routing vectors of the root page; ``longest`` is the greatest squared length of any vector."""

    routes: np.ndarray
    longest: float
    radii: np.ndarray | None = None

    @property
    def slack(self) -> float:
        """More than rounding can add to a distance."""
        return 1e-6 * (1 + np.sqrt(self.longest))


class Subtree:
    """Pages of one share: each has a routing vector, a covering radius and its entries' distances to it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, root: Root, parent: int):
        order = np.argsort(ids)
        self.ids, self.vectors = ids[order], vectors[order]
        points = lifted(self.vectors, root.longest)
        self.routes = points[:: PAGE_ENTRIES]
        apart = distances(points, self.routes)
        page = apart.argmin(axis=1)
        order = np.argsort(page, kind="stable")
        self.ids, self.vectors = self.ids[order], self.vectors[order]
        self.to_route = apart[order, page[order]]
        self.starts = np.searchsorted(page[order], np.arange(len(self.routes) + 1))
        self.radii = np.zeros(len(self.routes))
        np.maximum.at(self.radii, page[order], self.to_route)
        self.to_parent = distances(self.routes, root.routes[parent : parent + 1])[:, 0]
        self.root, self.parent = root, parent

    def nearest(self, own: int, query: np.ndarray, k: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best within distance ``reach``, without the query's own row."""
        slack, length = self.root.slack, (query**2).sum() + self.root.longest
        to_parent = np.sqrt(max(length - 2 * query @ self.root.routes[self.parent, :-1], 0))
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        near = np.flatnonzero(np.abs(to_parent - self.to_parent) - self.radii <= reach + slack)
        to_route = np.sqrt(np.maximum(length - 2 * self.routes[near, :-1] @ query, 0))
        bound = to_route - self.radii[near]
        order = np.argsort(bound)
        near, to_route, bound = near[order], to_route[order], bound[order]
        at, width = 0, 1
        while at < len(near) and bound[at] <= reach + slack:
            pages, far = near[at : at + width], to_route[at : at + width]
            sizes = self.starts[pages + 1] - self.starts[pages]
            entries = np.repeat(self.starts[pages] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            entries = entries[np.abs(np.repeat(far, sizes) - self.to_route[entries]) <= reach + slack]
            entries = entries[self.ids[entries] != own]
            ids = np.concatenate([ids, self.ids[entries]])
            scores = np.concatenate([scores, self.vectors[entries] @ query])
            top = best(scores, ids, k)
            ids, scores = ids[top], scores[top]
            if len(ids) == k:
                reach = min(reach, np.sqrt(max(length - 2 * scores[-1], 0)))
            at, width = at + width, width * 2
        return ids, scores


def build_root(vectors: DataFrame, rows: int) -> tuple[Root, DataFrame, dict[int, int]]:
    """The root page, the vectors with the subtree (part) each belongs to, and the subtrees' sizes.

    Routing vectors are a bounded sample; every vector is indexed.
    """
    longest = vectors.agg(F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    wanted = min(ROOT_ENTRIES, max(1, rows // share_rows(rows)))
    routes = [r.v for r in hash_sample(vectors, "id", wanted).orderBy("id").limit(2 * wanted).collect()]
    root = Root(lifted(np.array(routes or [vectors.first().v]), longest), longest)

    @F.pandas_udf("part int, apart double")
    def placed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            apart = distances(lifted(matrix(batch), root.longest), root.routes)
            yield pd.DataFrame({"part": apart.argmin(axis=1), "apart": apart.min(axis=1)})

    assigned = stored(vectors.withColumn("p", placed("v")).select("id", "v", "p.part", "p.apart"), "tree-parts")
    sizes = {r.part: r for r in assigned.groupBy("part").agg(F.count("id").alias("n"), F.max("apart").alias("radius")).collect()}
    root.radii = np.array([sizes[p].radius if p in sizes else -np.inf for p in range(len(root.routes))])
    return root, assigned, {p: r.n for p, r in sizes.items()}


def top_products(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """The k largest inner products of every query row with all other rows, found exactly.

    ``vectors`` has id and v, ``queries`` says which rows are queries.  Ties go
    to smaller ids.  An id that several rows have is one result, with its best
    product, and never its own.  Without two usable vectors there are no rows.
    """
    vectors = stored(vectors, "tree-vectors")
    rows = vectors.count()
    if not rows:
        return ranked(vectors.sparkSession.createDataFrame([], "query_id bigint, ids array<bigint>, scores array<double>"), k, "double")
    root, assigned, sizes = build_root(vectors, rows)
    shares = stored(in_pieces(assigned, sizes, share_rows(rows)).drop("apart"), "tree-shares")
    asked = vectors.where(queries).select(F.col("id").alias("query_id"), F.col("v").alias("q"))

    @F.pandas_udf("array<int>")
    def parts(asked: pd.Series, reach: pd.Series) -> pd.Series:
        """The nearest subtree, or with a reach all others that it touches."""
        q = matrix(asked)
        apart = distances(np.concatenate([q, np.zeros((len(q), 1))], axis=1), root.routes)
        order = apart.argmin(axis=1)
        touched = apart - root.radii <= reach.to_numpy()[:, None] + root.slack
        touched[np.arange(len(q)), order] = False
        first = np.isneginf(reach.to_numpy())
        return pd.Series([[int(o)] if f else np.flatnonzero(t).tolist() for o, f, t in zip(order, first, touched)])

    def scan(share: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        tree = Subtree(share["id"].to_numpy(), matrix(share["v"]), root, int(share["part"].iloc[0]))
        found = zip(asked["query_id"], matrix(asked["q"]), asked["reach"])
        return packed([(own, *tree.nearest(own, q, k, reach)) for own, q, reach in found])

    home = asked.withColumn("part", F.explode(parts("q", F.lit(float("-inf")))))
    first = search(shares, home.withColumn("reach", F.lit(float("inf"))), scan, "tree-nearest")
    length = F.aggregate("q", F.lit(0.0), lambda s, x: s + x * x) + F.lit(root.longest)
    single = first.select("query_id", F.inline(F.arrays_zip("ids", "scores"))).groupBy("query_id", "ids").agg(F.max("scores").alias("score"))
    best_so_far = F.sort_array(F.collect_list("score"), asc=False)
    worst = single.groupBy("query_id").agg(F.get(best_so_far, F.lit(k - 1)).alias("worst"))
    reach = F.coalesce(F.sqrt(F.greatest(length - 2 * F.col("worst"), F.lit(0.0))), F.lit(float("inf")))
    reached = asked.join(worst, "query_id", "left").select("query_id", "q", reach.alias("reach"))
    others = reached.withColumn("part", F.explode(parts("q", "reach")))
    second = search(shares, others, scan, "tree-others")
    return ranked(first.unionByName(second), k, "double")


def search_quantized(spark: SparkSession, source: str, every_nth: int = 50, k: int = 5) -> DataFrame:
    """The k best integer inner products of every 50th embedding, components as floor(256 x)."""
    rows = usable(table(spark, source, "embeddings"), "vec_id", "embedding")
    whole = rows.withColumn("v", F.transform("v", lambda x: F.floor(x * 256).cast("double")))
    return top_products(whole, every(F.col("id"), every_nth), k).withColumn("score", F.col("score").cast("bigint"))
