"""Distributed positions, exact quantiles and the chronological split."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from tillflow.operators.ranking import exact_quantiles, global_positions
from tillflow.operators.split import chronological_split


def test_positions_are_dense_and_ordered(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 50), i) for i in range(500)]  # many ties in the first key
    df = spark.createDataFrame(rows, "k int, i int").repartition(7)
    pos = global_positions(df, ["k", "i"]).orderBy("position").collect()
    assert [r.position for r in pos] == list(range(500))
    assert [(r.k, r.i) for r in pos] == sorted(rows)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    a = np.round(rng.exponential(10, 301), 2)
    b = rng.integers(0, 4, 301).astype(float)  # heavy ties
    rows = [(float(x), float(y) if i % 7 else None) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double")
    got = {(r.column_name, r.prob): r.value for r in exact_quantiles(df, ["a", "b"], [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    b_clean = np.array([y for _, y in rows if y is not None])
    for p in (0.0, 0.25, 0.5, 0.9, 1.0):
        assert np.isclose(got[("a", p)], np.quantile(a, p))
        assert np.isclose(got[("b", p)], np.quantile(b_clean, p))


def test_split_sizes_disjoint_and_time_ordered(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(i, base + dt.timedelta(hours=(i * 37) % 101), base, float(i % 5)) for i in range(103)]
    df = spark.createDataFrame(rows, "transaction_id bigint, ts timestamp_ntz, loaded_at timestamp_ntz, y double")
    split = chronological_split(df).collect()
    n = len(rows)
    s = int(n * 0.8)
    v = int(s * 0.8)
    parts = {p: [r for r in split if r.part == p] for p in ("train", "validation", "test")}
    assert (len(parts["train"]), len(parts["validation"]), len(parts["test"])) == (v, s - v, n - s)
    assert max(r.ts for r in parts["train"]) <= min(r.ts for r in parts["validation"])
    assert max(r.ts for r in parts["validation"]) <= min(r.ts for r in parts["test"])
    assert sorted(r.position for r in split) == list(range(n))


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from tillflow.operators.clean import valid_lines
    from tillflow.plans.stores import store_efficiency
    from tillflow.sources.tables import Sources

    src = Sources(spark, f"{data_dir}/sf0.001")
    lines = valid_lines(src.pos_transactions)
    a = sorted(map(tuple, store_efficiency(lines, src.stores).collect()))
    b = sorted(map(tuple, store_efficiency(lines.repartition(13, F.rand(1)), src.stores).collect()))
    assert a == b


def test_quantiles_of_a_column_with_one_dominant_value(spark):
    values = [7.0] * 5000 + [float(i) for i in range(500)]
    df = spark.createDataFrame([(v, None) for v in values], "a double, empty double")
    found = {(r.column_name, r.prob): r.value for r in exact_quantiles(df, ["a", "empty"], [0.001, 0.5, 0.95]).collect()}
    for p in (0.001, 0.5, 0.95):
        assert np.isclose(found["a", p], np.quantile(values, p)) and found["empty", p] is None
