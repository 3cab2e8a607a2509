"""Word vectors learned from which words share texts, so that words used alike come out alike.

Words are counted with their neighbours, each pair is weighed by how much more
often it occurs than by chance, and a randomised factorisation turns the sparse
table of weights into one short vector per word.  All tables have one row per
word or per pair of neighbours and stay distributed; only small square matrices,
as wide as a vector, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.cross_products import summed_products
from tillflow.session import cut_lineage

VECTORS = "word string, vector array<double>"


def neighbour_weights(texts: DataFrame, words: str = "words", reach: int = 5) -> DataFrame:
    """(a, b, weight) for words at most ``reach`` apart, both ways round.

    The weight is the logarithm of how many times more often the pair occurs than
    it would by chance; pairs that don't occur more often are left out.
    """
    kept = F.filter(words, lambda w: w.isNotNull() & (w != ""))
    placed = texts.select(kept.alias("w")).select("w", F.posexplode("w").alias("place", "a"))
    pairs = placed.select("a", F.explode(F.slice("w", F.col("place") + 2, F.lit(reach))).alias("b")).where("a <> b")
    once = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    both = once.unionByName(once.select(F.col("b").alias("a"), F.col("a").alias("b"), "n"))
    counts = cut_lineage(both.groupBy("a", "b").agg(F.sum("n").cast("double").alias("n")))
    used = counts.groupBy("a").agg(F.sum("n").alias("n_a"))
    total = used.agg(F.sum("n_a").alias("total"))
    weight = F.log(F.col("n") * F.col("total") / (F.col("n_a") * F.col("n_b")))
    rows = counts.join(used, "a").join(used.toDF("b", "n_b"), "b").crossJoin(F.broadcast(total))
    return rows.select("a", "b", weight.alias("weight")).where("weight > 0")


def _spread(weights: DataFrame, vectors: DataFrame, size: int) -> DataFrame:
    """Each word's weighted sum of its neighbours' vectors."""
    sums = [F.sum(F.col("weight") * F.col("vector")[i]) for i in range(size)]
    return weights.join(vectors.withColumnRenamed("word", "b"), "b").groupBy(F.col("a").alias("word")).agg(F.array(*sums).alias("vector"))


def _matrix(batch: pd.DataFrame) -> np.ndarray:
    return np.stack(batch["vector"].to_numpy())


def _independent(vectors: DataFrame, size: int) -> tuple[DataFrame, int]:
    """The vectors with their columns made orthogonal and of length 1, without columns that add nothing."""
    strength, directions = np.linalg.eigh(summed_products(vectors, lambda b: _matrix(b) if len(b) else np.zeros((0, size)), size))
    kept = strength > 1e-10 * max(strength.max(), 1e-300)
    turn = directions[:, kept] / np.sqrt(strength[kept])

    def turned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(vector=list(_matrix(batch) @ turn))

    return vectors.mapInPandas(turned, VECTORS), int(kept.sum())


def word_vectors(texts: DataFrame, words: str = "words", size: int = 32, reach: int = 5, rounds: int = 3) -> DataFrame:
    """(word, vector) for every word that some text uses more often than by chance beside another.

    ``words`` names an array column; null and empty words are passed over.  Runs agree,
    because the random start is drawn from each word's hash.
    """
    weights = cut_lineage(neighbour_weights(texts, words, reach))
    signs = [F.when(F.xxhash64("a", F.lit(i)) % 2 == 0, 1.0).otherwise(-1.0) for i in range(size)]
    vectors = weights.select("a").distinct().select(F.col("a").alias("word"), F.array(*signs).alias("vector"))
    for _ in range(rounds):
        vectors, size = _independent(cut_lineage(_spread(weights, vectors, size)), size)
        if not size:
            return vectors
    return cut_lineage(_spread(weights, vectors, size))


def vector_cosine(x: str | Column, y: str | Column) -> Column:
    """Cosine of two vectors; null if one is null or has length 0."""

    def dot(a: str | Column, b: str | Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda p, q: p * q), F.lit(0.0), lambda total, v: total + v)

    lengths = F.sqrt(dot(x, x) * dot(y, y))
    return F.when(lengths > 0, F.greatest(F.least(dot(x, y) / lengths, F.lit(1.0)), F.lit(-1.0)))


def compared_words(vectors: DataFrame, pairs: DataFrame, first: str, second: str) -> DataFrame:
    """``pairs`` with the similarity of its two word columns; 0 for words that have no vector."""
    known = pairs.join(vectors.toDF(first, "_x"), first, "left").join(vectors.toDF(second, "_y"), second, "left")
    return known.withColumn("similarity", F.coalesce(vector_cosine("_x", "_y"), F.lit(0.0))).drop("_x", "_y")
