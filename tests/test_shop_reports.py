"""Whole jobs on the made-up shop; every expected row was worked out by hand from its seven sale lines."""

import datetime as dt

import pytest
from tests.fixtures import write_shop
from tillflow.plans import customers, explore, features, forecast, revenue, stores
from tillflow.sources import ingest

DAYS = ["2024-01-01", "2024-01-20", "2024-02-04", "2024-02-05", "2024-03-01", "2024-03-02"]
AMOUNTS = [10, 20, 30, 60, 40, 50]
DATES = [dt.date.fromisoformat(d) for d in DAYS]


def at(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_shop(spark, str(tmp_path_factory.mktemp("shop")))


def test_rows_that_a_filter_or_a_series_keeps(spark, shop):
    assert sorted(r.transaction_id for r in explore.date_preset_filter_job(spark, shop).collect()) == [3, 4, 5, 6]
    last = {(r.store_id, r.product_id): r.transaction_id for r in features.series_last_row_job(spark, shop).collect()}
    assert last == {(1, 1): 5, (2, 2): 4, (9, 9): 6}
    assert [r.transaction_id for r in ingest.table_preview_job(spark, shop).collect()] == [1, 2, 3, 4, 5]
    assert [r.transaction_id for r in explore.enriched_export_job(spark, shop).orderBy("transaction_id").collect()] == [1, 2, 3, 4, 5, 6]


def test_future_rows_start_after_the_last_sale(spark, shop):
    grid = features.future_grid_job(spark, shop).collect()
    assert len(grid) == 3 * 180 and {r.step for r in grid} == set(range(1, 181))
    assert all(r.date == at("2024-03-02") + dt.timedelta(days=r.step) for r in grid)
    first = forecast.future_forecast_job(spark, shop).where("store_id = 9 and date = '03/03/2024'").first()
    assert tuple(first) == ("03/03/2024", 9, 9, 1.5, "baseline", "low", at("2025-01-01"))
    tested = {(r.transaction_id, r.actual, r.predicted) for r in forecast.baseline_forecast_job(spark, shop).collect()}
    assert tested == {(5, 4.0, 1.5), (6, 1.0, 1.5)}


def test_categories_first_seen_after_training(spark, shop):
    found = features.unseen_categories_job(spark, shop).where("column_name = 'category'").collect()
    assert list(map(tuple, found)) == [("category", "Unknown", 1)]


def test_schemas_of_the_source_tables(spark, shop):
    columns = {(r.table_name, r.position): (r.column_name, r.data_type) for r in ingest.catalog_columns_job(spark, shop).collect()}
    assert len(columns) == 71 and columns["products", 6] == ("base_cost", "decimal(12,2)")
    assert {(r.coverage_pct, len(r.unmapped)) for r in ingest.mapping_coverage_job(spark, shop).collect()} == {(100.0, 0)}


def test_sampled_names_are_buyers_and_stay_the_same(spark, shop):
    names = [{r.customer_name for r in customers.sample_distinct_job(spark, shop).collect()} for _ in range(2)]
    assert names[0] == names[1] and len(names[0]) == 3 and names[0] < {"Ana", "Ben", "Cleo", "Dan"}


def test_approximate_segments_hold_every_customer(spark, shop):
    found = {r.segment: r for r in customers.approx_ltv_segments_job(spark, shop).collect()}
    assert set(found) == {"Low", "Medium", "High", "Premium"} and sum(r.customers for r in found.values()) == 4
    assert found["Premium"].upper_edge is None and {found[s].upper_edge for s in ("Low", "Medium", "High")} <= {20.0, 40.0, 60.0}


def test_least_and_most_efficient_stores(spark):
    scores = spark.createDataFrame([("a", 1.0), ("b", 5.0), ("c", 5.0), ("d", 2.0), ("e", None)], "store_display string, efficiency_score double")
    found = {(r.side, r.rank): r.store_display for r in stores.efficiency_extremes(scores).collect()}
    assert found == {("top", 1): "b", ("top", 2): "c", ("top", 3): "d", ("bottom", 1): "a", ("bottom", 2): "d", ("bottom", 3): "b"}
