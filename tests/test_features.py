"""Feature jobs: no leakage from later rows, fitted statistics from training rows only."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from tests.fixtures import write_shop
from tillflow import session
from tillflow.operators.series import daily_units, lag_features, sequence_windows
from tillflow.plans.features import build_feature_matrix, future_features
from tillflow.sources.tables import Sources


def _lines(spark, quantities):
    base = dt.datetime(2024, 1, 1, 10)
    rows = [(i, 1, 1, base + dt.timedelta(days=i), base, Decimal(str(q)) if q is not None else None) for i, q in enumerate(quantities)]
    return spark.createDataFrame(rows, "transaction_id bigint, store_id bigint, product_id bigint, ts timestamp_ntz, loaded_at timestamp_ntz, quantity decimal(12,3)")


def test_changing_a_later_quantity_never_changes_earlier_features(spark):
    q = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3]
    a = lag_features(_lines(spark, q)).orderBy("ts").collect()
    q2 = q[:6] + [100, 200, 300, 400]
    b = lag_features(_lines(spark, q2)).orderBy("ts").collect()
    for x, y in list(zip(a, b))[:7]:
        assert (x.lag_1, x.lag_7, x.rolling_mean_7, x.rolling_std_7) == (y.lag_1, y.lag_7, y.rolling_mean_7, y.rolling_std_7)


def test_daily_units_fill_gaps_and_windows(spark):
    base = dt.datetime(2024, 1, 1, 10)
    rows = [(1, 1, 1, base, base, Decimal("2")), (2, 1, 1, base + dt.timedelta(days=3), base, Decimal("-1.5"))]
    df = spark.createDataFrame(rows, "transaction_id bigint, store_id bigint, product_id bigint, ts timestamp_ntz, loaded_at timestamp_ntz, quantity decimal(12,3)")
    days = daily_units(df).orderBy("day").collect()
    assert [r.units for r in days] == [2.0, 0.0, 0.0, -1.5]
    wins = sequence_windows(daily_units(df), 2).orderBy("day").collect()
    assert [(r.window, r.label) for r in wins] == [([2.0, 0.0], 0.0), ([0.0, 0.0], -1.5)]


def test_kept_steps_take_little_room(spark, monkeypatch, scratch):
    monkeypatch.setattr(session, "shared_dir", lambda _: scratch)
    spark.sparkContext.setCheckpointDir(scratch)
    rows = spark.range(100_000).select("id", *[(F.col("id") % n).cast("double").alias(f"c{n}") for n in range(2, 22)])
    kept = session.cut_lineage(rows)
    assert kept.exceptAll(rows).isEmpty() and kept.count() == 100_000
    assert 0 < sum(f.stat().st_size for f in Path(scratch).rglob("*") if f.is_file()) < 100_000 * 21 * 8 / 2


def test_feature_table_keeps_neither_wide_nor_future_rows(spark, monkeypatch, scratch):
    monkeypatch.setattr(session, "shared_dir", lambda _: f"{scratch}/kept")
    matrix = build_feature_matrix(Sources(spark, write_shop(spark, f"{scratch}/shop")), periods=1)
    assert matrix.where("part = 'future'").count() == 3 * 30
    kept = [spark.read.parquet(str(f)) for f in Path(scratch).glob("kept/tillflow/steps/*")]
    assert kept and not any({"price_x_age", "category_encoded"} & set(df.columns) for df in kept)
    assert all(df.where("part = 'future'").isEmpty() for df in kept if "part" in df.columns)


def test_future_days_are_laid_out_after_all_shuffles(spark):
    plan = future_features(_lines(spark, [1, 2, 3]))._jdf.queryExecution().executedPlan().toString()
    assert plan.index("BroadcastNestedLoopJoin") < plan.index("Exchange hashpartitioning")
