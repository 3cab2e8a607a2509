"""The worked fixture: every expectation follows from the report definitions."""

import math

import pytest

from tests.fixtures import frames
from tillflow.operators.clean import invalid_lines, valid_lines
from tillflow.operators.series import lag_features
from tillflow.plans import customers as C
from tillflow.plans import finance as FI
from tillflow.plans import revenue as R
from tillflow.plans import stores as S


@pytest.fixture()
def tables(spark):
    pos, stores, products = frames(spark)
    return valid_lines(pos), pos, stores, products


def test_bad_time_is_set_aside(tables):
    lines, pos, _, _ = tables
    assert lines.count() == 6
    assert [r.transaction_id for r in invalid_lines(pos).collect()] == [7]
    padded = lines.where("transaction_id = 4").first()
    assert str(padded.ts) == "2024-02-05 01:00:00"


def test_headline_figures(tables, spark):
    lines, _, stores, _ = tables
    empty = spark.createDataFrame([], "x int")
    k = R.executive_kpis(lines, stores, empty, empty).first()
    assert (k.total_revenue, k.line_count, k.revenue_per_line) == (210.0, 6, 35.0)
    g = R.period_growth(lines, 30).first()
    assert (g.current_revenue, g.previous_revenue, g.growth_pct) == (180.0, 20.0, 800.0)


def test_store_labels_and_days(tables):
    lines, _, stores, _ = tables
    labels = {r.store_id: r.store_display for r in S.label_stores(lines, stores).collect()}
    assert labels == {1: "Alpha", 2: "Beta", 9: "Store 9"}
    days = {r.store_display: r.active_days for r in S.store_efficiency(lines, stores).collect()}
    assert days == {"Alpha": 61, "Beta": 1, "Store 9": 1}


def test_categories_and_profit(tables):
    lines, _, _, products = tables
    top = [(r.category, r.revenue, r.leader_share_pct) for r in FI.top_categories(lines, products).orderBy("rank").collect()]
    assert top == [("Food", 90.0, 56.25), ("Drinks", 70.0, 56.25)]
    p = FI.profit_summary(lines, products).first()
    assert (p.revenue, p.cost, p.profit, p.band) == (210.0, 88.0, 72.0, "strong")
    assert round(p.margin_pct, 2) == 34.29
    rows = {r.transaction_id: (r.cost, r.profit) for r in FI.line_profit(lines, products).collect()}
    assert rows[6] == (None, None)


def test_ltv_segments_share_ties(tables):
    lines = tables[0]
    seg = C.ltv_segments(C.customer_ltv(lines)).collect()
    assert {(r.p25, r.p50, r.p75) for r in seg} == {(35.0, 40.0, 45.0)}
    assert {r.customer_id: r.segment for r in seg} == {1: "Medium", 2: "Low", 3: "Premium", 4: "Medium"}


def test_months_growth_trend_acceleration(tables):
    lines = tables[0]
    months = R.monthly_performance(lines)
    g = R.monthly_growth(months).orderBy("month").collect()
    assert [r.revenue for r in g] == [30.0, 90.0, 90.0]
    assert [r.growth_pct for r in g] == [None, 200.0, 0.0]
    t = R.monthly_trendlines(months).first()
    assert (round(t.revenue_slope, 9), round(t.revenue_intercept, 9)) == (30.0, 40.0)
    acc = R.revenue_acceleration(months).collect()
    assert [r.acceleration for r in acc] == [-30.0, -30.0, -30.0]


def test_lags_exclude_current_row(tables):
    lines = tables[0]
    rows = lag_features(lines).where("store_id = 1 AND product_id = 1").orderBy("ts").collect()
    assert [r.lag_1 for r in rows] == [None, 1.0, 2.0]
    assert [r.rolling_mean_7 for r in rows] == [None, 1.0, 1.5]
    assert rows[0].rolling_std_7 is None and rows[1].rolling_std_7 is None
    assert math.isclose(rows[2].rolling_std_7, 0.70710678, rel_tol=1e-6)
