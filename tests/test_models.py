"""Model operators against closed forms and planted signals."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tillflow.operators import models as M
from tillflow.operators.series import daily_units
from tillflow.plans.forecast import sequence_score


def _split(spark, n=400, seed=0):
    rng = np.random.default_rng(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        t = base + dt.timedelta(hours=int(rng.integers(0, 24 * 60)))
        rows.append((i, i, t, "train" if i < 0.64 * n else ("validation" if i < 0.8 * n else "test")))
    df = spark.createDataFrame(rows, "position bigint, transaction_id bigint, ts timestamp_ntz, part string")
    df = M.with_calendar_inputs(df)
    noise = F.randn(7) * 0.1
    return df.withColumn("y", 2.0 + 0.3 * F.col("hour") - 0.5 * F.col("is_weekend") + noise)


def test_ridge_matches_closed_form(spark):
    split = _split(spark).cache()
    pdf = split.where("part != 'test'").toPandas()
    X = np.column_stack([np.ones(len(pdf)), pdf["hour"], pdf["weekday"], pdf["is_weekend"]])
    alpha = 1.0
    pen = np.diag([0.0, alpha, alpha, alpha])
    beta = np.linalg.solve(X.T @ X + pen, X.T @ pdf["y"].to_numpy())
    test = split.where("part = 'test'").toPandas().sort_values("position")
    Xt = np.column_stack([np.ones(len(test)), test["hour"], test["weekday"], test["is_weekend"]])
    expect = np.maximum(Xt @ beta, 0)
    got = M.fit_and_predict("ridge", split, M.CALENDAR_FEATURES, alpha=alpha).toPandas().sort_values("position")
    assert np.allclose(got["predicted"].to_numpy(), expect, atol=1e-6)


def test_metrics_match_numpy(spark):
    rows = [("m", 1.0, 1.5), ("m", 2.0, 1.0), ("m", 4.0, 4.0), ("m", None, 3.0), ("m", 2.0, float("nan"))]
    m = M.regression_metrics(spark.createDataFrame(rows, "model_name string, actual double, predicted double")).first()
    a, p = np.array([1.0, 2.0, 4.0]), np.array([1.5, 1.0, 4.0])
    assert m.pairs == 3
    assert np.isclose(m.mse, np.mean((a - p) ** 2)) and np.isclose(m.mae, np.mean(np.abs(a - p)))
    assert np.isclose(m.r2, 1 - np.sum((a - p) ** 2) / np.sum((a - a.mean()) ** 2))
    assert np.isclose(m.mape, np.mean(np.abs(a - p) / a) * 100)


def test_metrics_without_pairs_are_infinite(spark):
    rows = [("m", None, 1.0)]
    m = M.regression_metrics(spark.createDataFrame(rows, "model_name string, actual double, predicted double")).first()
    assert m.pairs == 0 and m.rmse == float("inf") and m.r2 == float("-inf")


def _daily(spark, values):
    base = dt.date(2024, 1, 1)
    rows = [(1, 1, base + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "store_id bigint, product_id bigint, day date, units double")


def _series(units):
    days = pd.date_range("2024-01-01", periods=len(units)).date
    return pd.DataFrame({"store_id": 1, "product_id": 1, "day": days, "units": np.asarray(units, float)})


def test_sequence_scores_invert_the_scaling_of_the_training_days(spark):
    days = _daily(spark, [0, 10, 0, 10, 0, 10, 0, 10, 500, 500])

    def last_scaled_value():
        return lambda batch: batch.reshape(-1, 2)[:, 1]

    found = sequence_score(days, last_scaled_value, length=2).orderBy("day").collect()
    assert [r.predicted for r in found] == [104.0, 104.0, 10.0, 0.0, 10.0, 0.0, 10.0, 0.0, 10.0, 500.0]


def test_sequence_scores_shuffle_only_days_with_sales(spark):
    lines = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, d), 2) for d in (1, 5, 20)], "store_id int, product_id int, ts timestamp, quantity int")
    found = sequence_score(daily_units(lines))
    assert [r.actual for r in found.orderBy("day").collect()] == [2.0 if d in (1, 5, 20) else 0.0 for d in range(1, 21)]
    # By series and day, then by series: once for the rows and once for the range of their units.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 4


def test_trees_learn_the_same_from_counted_lines(spark):
    noise = (F.col("id") * 37 % 11).cast("double")
    fit = spark.range(20_000).select("id", (F.col("id") % 12).cast("double").alias("hour"), (F.col("id") % 7).cast("double").alias("weekday"))
    fit = fit.withColumn("y", F.col("hour") * F.col("weekday") + noise)
    features = ("hour", "weekday")
    rows, lines = M.tree_rows(fit, features, "y", size=1)
    assert lines == 20_000 and rows.count() <= 12 * 7 * 8 and rows.agg(F.sum("_weight")).first()[0] == 20_000
    assert M.tree_rows(fit, ("id", "hour"), "y")[1] is None
    plain = GBTRegressor(featuresCol="features", labelCol="y", maxIter=3, maxDepth=3, seed=7).fit(M.assemble(fit, features))
    grid = M.assemble(fit.where("id < 84"), features)
    fivefold = M.gbt_model(fit.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(5)))), features, "y", iters=3, depth=3)
    counted, alone = ([r.prediction for r in m.transform(grid).orderBy("id").collect()] for m in (fivefold, plain))
    assert np.allclose(counted, alone)
