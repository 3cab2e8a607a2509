"""Sequence forecasts, word vectors and feature importances find what was planted in small made-up rows."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from tillflow.operators.importance import permutation_importance
from tillflow.operators.word_vectors import compared_words, word_vectors

DAILY = "store_id bigint, product_id bigint, day date, units double"


def test_words_used_alike_are_similar(spark):
    texts = [[w, thing] for w, things in {"big": "ab", "large": "ab", "red": "cd"}.items() for thing in things for _ in range(5)]
    texts += [["big", None, ""], [], None, ["alone"]]
    vectors = word_vectors(spark.createDataFrame([(t,) for t in texts], "words array<string>"))
    pairs = spark.createDataFrame([("big", "large"), ("big", "red"), ("big", "unknown")], "x string, y string")
    found = {r.y: r.similarity for r in compared_words(vectors, pairs, "x", "y").collect()}
    assert found["large"] > 0.99 and abs(found["red"]) < 0.01 and found["unknown"] == 0
    assert word_vectors(spark.createDataFrame([(None,)], "words array<string>")).count() == 0


def test_only_features_that_a_model_reads_are_important(spark):
    rng = np.random.default_rng(3)
    rows = [(i + 50, float(a), float(b), 0.0) for i, (a, b) in enumerate(rng.normal(size=(400, 2)))]
    test = spark.createDataFrame(rows, "position bigint, strong double, weak double, unread double")
    value = 3 * F.col("strong") + F.col("weak")

    def predict(copies):
        # The rows' own values can't be told from shuffled ones, so the truth is looked up by place.
        truth = test.select((F.col("position") - 50).alias("place"), value.alias("actual"))
        return copies.withColumn("place", F.floor(F.col("position") / 4)).join(truth, "place").select("position", "actual", value.alias("predicted"))

    found = {r.feature: r for r in permutation_importance(predict, test, ["unread", "weak", "strong"]).collect()}
    assert [found[f].importance_rank for f in ("strong", "weak", "unread")] == [1, 2, 3]
    assert abs(found["strong"].importance - 3 * 2**0.5) < 0.6 and found["unread"].importance == 0
    drawn = []
    permutation_importance(lambda copies: drawn.append(copies) or predict(copies), test, ["weak"])
    values = lambda rest: sorted(r.weak for r in drawn[0].where(f"position % 2 = {rest}").collect())
    assert values(0) == values(1) == sorted(r[2] for r in rows)
