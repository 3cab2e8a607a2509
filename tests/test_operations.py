"""Shop reports on small made-up rows."""

from pyspark.sql import functions as F

from tillflow.plans.operations import payment_mix, stock_alerts, stock_transfers, store_day_heatmap


def test_only_the_current_count_raises_an_alert(spark):
    log = spark.sql(
        """select * from values (1L, 1L, 1L, 1.0, 5.0, timestamp_ntz'2024-01-01'), (2L, 1L, 1L, 9.0, 5.0, timestamp_ntz'2024-01-02'),
        (3L, 2L, 1L, -2.0, 5.0, timestamp_ntz'2024-01-01'), (4L, 3L, 1L, 1.0, null, timestamp_ntz'2024-01-01')
        as t(stock_id, product_id, store_id, stock_quantity, min_threshold, updated_at)"""
    )
    assert [(r.product_id, float(r.shortfall)) for r in stock_alerts(log).collect()] == [(2, 7.0)]


def test_payment_methods_merge_by_case_and_spacing(spark):
    rows = [("Card ", 6.0), ("card", None), ("gift  CARD", 2.0), (" ", 2.0), (None, 0.0)]
    found = {r.payment_method: r for r in payment_mix(spark.createDataFrame(rows, "payment_method string, total_amount double")).collect()}
    assert {k: (r.revenue, r.line_count) for k, r in found.items()} == {"card": (6.0, 2), "gift card": (2.0, 1), None: (2.0, 2)}
    assert found["card"].revenue_share_pct == 60 and found["card"].line_share_pct == 40


def test_heatmap_counts_every_line_with_a_store(spark):
    times = ["2024-01-01 18:59:00", "2024-01-08 18:00:00", "2024-01-07 00:00:00"]
    rows = [(1, times[0], 2.0), (1, times[1], None), (1, times[2], None), (None, times[0], 9.0)]
    lines = spark.createDataFrame(rows, "store_id bigint, ts string, total_amount double").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    found = sorted(map(tuple, store_day_heatmap(lines).collect()))
    assert found == [(1, 0, 18, 2.0, 2), (1, 6, 0, 0.0, 1)]


def test_spare_stock_goes_where_it_is_short(spark):
    stock = [(1, 1, 50.0, 10.0, 1.0, 0.0), (1, 2, 4.0, None, 0.0, 0.0), (1, 3, 0.0, 6.0, 0.0, 6.0), (1, 4, 0.0, 5.0, 0.0, 5.0), (1, 5, None, 5.0, 0.0, None)]
    stock += [(2, 1, 9.0, 0.0, 0.0, 0.0), (3, 1, 0.0, 9.0, 0.0, 9.0), (4, 1, 3.0, 0.0, 0.0, 0.0), (4, 2, -1.0, 2.0, 0.0, 3.0)]
    names = ("product_id", "store_id", "stock_quantity", "min_threshold", "daily_units", "order_quantity")
    rows = spark.createDataFrame(stock, "product_id bigint, store_id bigint, stock_quantity double, min_threshold double, daily_units double, order_quantity double")
    log = rows.select(*names[:2], F.lit(1).alias("stock_id"), *(F.col(c).cast("decimal(12,3)").alias(c) for c in names[2:4]), F.lit("2024-01-01").cast("timestamp_ntz").alias("updated_at"))
    found = sorted(map(tuple, stock_transfers(rows.drop("min_threshold"), log).collect()))
    # Product 1: store 1 can spare 50 - 10 - 30 = 10 and store 2 its 4; stores 3 and 4 need 6 and 5.
    assert found == [(1, 1, 3, 6.0), (1, 1, 4, 4.0), (1, 2, 4, 1.0), (4, 1, 2, 3.0)]
