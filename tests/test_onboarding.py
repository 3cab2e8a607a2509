"""Mapped loads, audits and series continuations on small made-up rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillflow.operators.series import future_lags, lag_features, line_windows
from tillflow.plans.customers import cohort_retention
from tillflow.sources.audit import source_quality_audit
from tillflow.sources.ingest import read_canonical
from tillflow.sources.mapping import mapped_source_load
from tillflow.sources.tables import Sources


def test_mapped_columns_take_canonical_names_and_types(spark, scratch):
    made_up = spark.createDataFrame(
        [("7.5", 2.0005, dt.datetime(2024, 1, 2, 3, 4, 5), " x "), ("no", 1e12, None, None)], "nr string, qty double, at timestamp_ntz, pay string"
    )
    made_up.write.parquet(f"{scratch}/in/sold.parquet")
    mapping = {
        "transactions": ("sold", {"transaction_id": "nr", "quantity": "qty", "ts": "at", "payment_method": "pay", "discount": "off"}),
        "stores": ("sold", {"store_id": "shop"}),
        "products": ("absent", {"product_id": "nr"}),
    }
    report = {r.table_name: r for r in mapped_source_load(spark, f"{scratch}/in", f"{scratch}/out", mapping).collect()}
    assert {name: (r.status, r.rows, r.missing_columns) for name, r in report.items()} == {
        "transactions": ("loaded", 2, ["discount"]), "stores": ("failed", 0, ["store_id"]), "products": ("failed", 0, ["product_id"]),
    }
    rows = read_canonical(spark, f"{scratch}/out", "transactions").orderBy(F.desc_nulls_last("ts")).collect()
    assert list(map(tuple, rows)) == [(8, Decimal("2.001"), "2024-01-02 03:04:05", " x "), (None, None, None, None)]


def test_audit_writes_every_failing_row_with_its_checks(spark, data_dir, scratch):
    found = source_quality_audit(Sources(spark, f"{data_dir}/odd"), scratch).where("table_name = 'stock_levels'")
    written = spark.read.parquet(f"{scratch}/pos_transactions")
    raw = spark.read.parquet(f"{data_dir}/odd/pos_transactions.parquet")
    assert found.count() == 2 and written.columns == [*raw.columns, "failed_checks"]
    assert written.where("ts is null").count() == raw.where("ts is null").count()
    assert written.where("ts is null and not array_contains(failed_checks, 'bad_time')").count() == 0


def _one_long_series(spark, n=137):
    rows = spark.range(n).selectExpr("id transaction_id", "1L store_id", "if(id < 130, 1L, 2L) product_id", "id * id % 11 quantity")
    return rows.withColumns(
        {"ts": F.expr("timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, int(transaction_id))"), "loaded_at": F.col("ts")}
    )


def test_a_series_cut_into_blocks_keeps_its_lags_and_windows(spark):
    lines = _one_long_series(spark)
    for job in (lag_features, line_windows):
        whole, cut = (sorted(map(str, job(lines, block=b).collect())) for b in (1000, 20))
        assert whole == cut


def test_future_rows_go_on_with_the_last_quantity(spark):
    lines = _one_long_series(spark, 3).withColumn("quantity", F.when(F.col("transaction_id") < 2, 5.0).otherwise(2.0))
    rows = {r.step: r for r in future_lags(lines, 1).collect()}
    assert len(rows) == 30 and (rows[1].lag_1, rows[1].lag_7, rows[1].rolling_mean_7) == (2.0, None, 4.0)
    assert rows[5].lag_7 == 5.0 and (rows[30].lag_7, rows[30].rolling_mean_7, rows[30].rolling_std_7) == (2.0, 2.0, 0.0)


def test_retention_counts_customers_once_a_month(spark):
    rows = [(1, "2023-12-31", 1.0), (1, "2024-02-01", 2.0), (1, "2024-02-09", None), (2, "2023-12-01", None), (None, "2023-01-01", 9.0)]
    lines = spark.createDataFrame(rows, "customer_id int, day string, total_amount double").selectExpr("*", "cast(day as timestamp_ntz) ts")
    found = [tuple(r)[1:] for r in cohort_retention(lines).orderBy("month_no").collect()]
    assert found == [(0, 2, 2, 100.0, 1.0), (2, 2, 1, 50.0, 2.0)]
