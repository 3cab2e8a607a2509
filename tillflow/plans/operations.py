"""Reports for running the shops: stock and orders, payment methods, busy hours, products sold together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.times import weekday_no
from tillflow.operators.clean import valid_lines
from tillflow.session import cut_lineage
from tillflow.sources.tables import Sources
from tillflow.streaming.loads import canonical_load_rows, latest_stock


def revenue_and_lines() -> tuple:
    """Sum of known amounts, 0 if none is known, and the number of all lines."""
    return (
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("line_count"),
    )


def stock_alerts(log: DataFrame) -> DataFrame:
    """Current counts below their minimum; an older count never raises or hides an alert."""
    low = latest_stock(log).where("stock_quantity < min_threshold")
    shortfall = (F.col("min_threshold") - F.col("stock_quantity")).cast("decimal(13,3)").alias("shortfall")
    return low.select("store_id", "product_id", "stock_quantity", "min_threshold", shortfall, "updated_at")


def payment_mix(lines: DataFrame) -> DataFrame:
    """Revenue and share of lines per payment method, whatever its case and spacing; null is a method of its own."""
    tidy = F.trim(F.regexp_replace(F.lower("payment_method"), r"(?U)\s+", " "))
    method = F.when(tidy != "", tidy).alias("payment_method")
    per = lines.groupBy(method).agg(*revenue_and_lines())
    total = per.agg(F.sum("revenue").alias("all_revenue"), F.sum("line_count").alias("all_lines"))
    return per.crossJoin(F.broadcast(total)).select(
        "payment_method",
        "revenue",
        "line_count",
        F.when(F.col("all_revenue") != 0, F.col("revenue") / F.col("all_revenue") * 100).alias("revenue_share_pct"),
        (F.col("line_count") / F.col("all_lines") * 100).alias("line_share_pct"),
    )


def store_day_heatmap(lines: DataFrame) -> DataFrame:
    """Revenue per store, weekday (Monday 0) and hour of day."""
    keys = ("store_id", weekday_no("ts").cast("int").alias("weekday_no"), F.hour("ts").alias("hour"))
    return lines.where("store_id is not null").groupBy(*keys).agg(*revenue_and_lines())


DEMAND_DAYS = 30


def replenishment_plan(log: DataFrame, sales: DataFrame, cover_days: int = 30) -> DataFrame:
    """Per stock row: recent units a day, days until it runs out, and the order that covers ``cover_days``."""
    day = F.to_date("ts")
    last = sales.agg(F.max(day).alias("last_day"))
    recent = sales.crossJoin(F.broadcast(last)).where(day > F.date_sub("last_day", DEMAND_DAYS))
    demand = recent.groupBy("store_id", "product_id").agg(F.sum("quantity").cast("double").alias("units"))
    stock = F.col("stock_quantity").cast("double")
    need = F.coalesce(F.col("min_threshold").cast("double"), F.lit(0.0)) + cover_days * F.col("daily_units")
    rows = latest_stock(log).join(demand, ["store_id", "product_id"], "left")
    daily_units = F.greatest(F.coalesce("units", F.lit(0.0)), F.lit(0.0)) / DEMAND_DAYS
    return rows.withColumn("daily_units", daily_units).select(
        "store_id",
        "product_id",
        "stock_quantity",
        "daily_units",
        F.when(stock.isNotNull() & (F.col("daily_units") > 0), F.greatest(stock, F.lit(0.0)) / F.col("daily_units")).alias("days_left"),
        F.when(stock.isNotNull(), F.greatest(need - stock, F.lit(0.0))).alias("order_quantity"),
    )


def stock_transfers(plan: DataFrame, log: DataFrame, cover_days: int = 30) -> DataFrame:
    """Which store sends how much of a product to which, so that spare stock covers shortages before orders do.

    A store can spare what exceeds its minimum and ``cover_days`` of sales.  Per product,
    needs and spares are laid end to end on two lines; wherever a line changes its
    store, one transfer ends and the next begins.
    """
    exact = "decimal(28,6)"
    lows = latest_stock(log).select("store_id", "product_id", F.coalesce("min_threshold", F.lit(0)).alias("low"))
    kept = F.col("low") + F.round(cover_days * F.col("daily_units"), 6).cast(exact)
    rows = plan.where("order_quantity is not null").join(lows, ["store_id", "product_id"])
    need = F.round("order_quantity", 6).cast(exact)
    sides = F.array(
        F.struct(F.lit("to").alias("side"), need.alias("quantity")),
        F.struct(F.lit("from").alias("side"), (F.col("stock_quantity") - kept).cast(exact).alias("quantity")),
    )
    parts = rows.select("product_id", "store_id", F.inline(sides)).where("quantity > 0")
    laid = Window.partitionBy("product_id", "side").orderBy("store_id")
    ends = parts.withColumn("end", F.sum("quantity").over(laid)).groupBy("product_id", "end").agg(
        *(F.max(F.when(F.col("side") == side, F.col("store_id"))).alias(f"{side}_store_id") for side in ("from", "to"))
    )
    line = Window.partitionBy("product_id").orderBy("end")
    onwards = line.rowsBetween(0, Window.unboundedFollowing)
    stores = {c: F.first(c, ignorenulls=True).over(onwards) for c in ("from_store_id", "to_store_id")}
    length = F.col("end") - F.coalesce(F.lag("end").over(line), F.lit(0))
    moved = ends.withColumns({**stores, "quantity": length.cast("double")})
    return moved.dropna(subset=list(stores)).select("product_id", "from_store_id", "to_store_id", "quantity")


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products in one basket: what a customer buys in one store on one day.

    A basket holds each product once, so its pairs are bounded by the product range.
    """
    basket = ["customer_id", "store_id", "day"]
    known = lines.dropna(subset=["customer_id", "store_id", "product_id"]).withColumn("day", F.to_date("ts"))
    items = cut_lineage(known.select(*basket, "product_id").distinct())
    sold = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    total = items.select(*basket).distinct().agg(F.count(F.lit(1)).alias("all_baskets"))
    first = items.withColumnRenamed("product_id", "product_a")
    second = items.withColumnRenamed("product_id", "product_b")
    pairs = first.join(second, basket).where("product_a < product_b")
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    return (
        counted.join(sold.toDF("product_a", "baskets_a"), "product_a")
        .join(sold.toDF("product_b", "baskets_b"), "product_b")
        .crossJoin(F.broadcast(total))
        .select(
            "product_a", "product_b", "baskets", "baskets_a", "baskets_b",
            (F.col("baskets").cast("double") * F.col("all_baskets") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"),
        )
    )


def stock_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_alerts(Sources(spark, source_dir).stock_levels)


def payment_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_mix(valid_lines(Sources(spark, source_dir).pos_transactions))


def store_day_heatmap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_day_heatmap(valid_lines(Sources(spark, source_dir).pos_transactions))


def replenishment_plan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return replenishment_plan(src.stock_levels, canonical_load_rows(src.pos_transactions).where("is_valid"))


def stock_transfer_plan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    log = Sources(spark, source_dir).stock_levels
    return stock_transfers(replenishment_plan_job(spark, source_dir), log)


def products_bought_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return products_bought_together(valid_lines(Sources(spark, source_dir).pos_transactions))
