"""Rules that a wrong implementation would break without failing, on small made-up rows."""

import math

import pytest

from tillflow.operators.models import ensemble_predictions
from tillflow.plans.features import one_per_key
from tillflow.operators.series import lag_features


@pytest.mark.parametrize("bad", [None, float("-inf"), float("nan")])
def test_an_ensemble_drops_a_member_with_one_bad_output(spark, bad):
    schema = "position bigint, transaction_id bigint, actual double, predicted double"
    good = spark.createDataFrame([(1, 1, 2.0, 4.0), (2, 2, 2.0, 6.0)], schema)
    other = spark.createDataFrame([(1, 1, 2.0, 100.0), (2, 2, 2.0, bad)], schema)
    found = {r.position: r.predicted for r in ensemble_predictions({"a": good, "b": other}).collect()}
    assert found == {1: 4.0, 2: 6.0}


def test_repeated_lines_keep_their_own_lags(spark):
    schema = "transaction_id bigint, store_id bigint, product_id bigint, ts timestamp_ntz, loaded_at timestamp_ntz, quantity double, position bigint"
    lines = spark.sql("select 1L, 1L, 1L, timestamp_ntz'2024-01-01', timestamp_ntz'2024-01-02' + make_interval(0,0,0,id), id * 10D, id from range(3)").toDF(
        *[c.split()[0] for c in schema.split(", ")]
    )
    found = {r.position: r.lag_1 for r in lag_features(lines, extra=("position",)).collect()}
    assert found == {0: None, 1: 0.0, 2: 10.0}


def test_one_row_per_key(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (2, None)], "k int, v string")
    assert sorted(map(tuple, one_per_key(df, "k").collect())) == [(1, "a"), (2, None)]


def test_an_ensemble_shuffles_its_predictions_once(spark):
    one = spark.range(10).selectExpr("id as position", "id as transaction_id", "1D as actual", "double(id) as predicted")
    plan = ensemble_predictions({"a": one, "b": one})._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(position") == 1
