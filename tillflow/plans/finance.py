"""Profit, cost and product reports.

Line cost is ``quantity × base_cost`` and line profit ``total_amount − cost``.
Because ``base_cost`` is constant for a products row, the sums these reports
need factor through a per-product aggregate of the sale lines:

* cost over lines with a quantity = base_cost × Σ quantity
* profit over lines with amount and quantity = Σ amount − base_cost × Σ quantity

so the fact table is reduced to one row per product before it meets the
product dimension.  The arithmetic stays in decimals and is exact.  The
row-level ``line_profit`` table is still available for callers who need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.numbers import round_half_even
from tillflow.operators.clean import valid_lines
from tillflow.operators.labels import product_display
from tillflow.sources.tables import Sources


def line_profit(lines: DataFrame, products: DataFrame) -> DataFrame:
    prod = products.where(F.col("product_id").isNotNull()).select(
        "product_id", "category", "base_cost"
    )
    cost = F.col("quantity") * F.col("base_cost")
    return (
        lines.select("transaction_id", "product_id", "quantity", "total_amount")
        .join(prod, "product_id", "left")
        .select(
            "transaction_id",
            "product_id",
            "category",
            "quantity",
            F.col("total_amount").cast("double").alias("total_amount"),
            F.col("base_cost").cast("double").alias("base_cost"),
            cost.cast("double").alias("cost"),
            (F.col("total_amount") - cost).cast("double").alias("profit"),
        )
    )


def product_sums(lines: DataFrame) -> DataFrame:
    """Per product_id (null included): the sums the profit reports factor into."""
    amt, qty = F.col("total_amount"), F.col("quantity")
    both = amt.isNotNull() & qty.isNotNull()
    return lines.groupBy("product_id").agg(
        F.sum(amt).alias("_rev"),
        F.count(amt).alias("_n"),
        F.sum(qty).alias("_qty"),
        F.sum(F.when(both, amt)).alias("_amt_both"),
        F.sum(F.when(both, qty)).alias("_qty_both"),
    )


def profit_rows(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product sums joined to every matching products row, with cost and profit."""
    prod = products.where(F.col("product_id").isNotNull()).select(
        "product_id", "category", "base_cost"
    )
    sums = product_sums(lines)
    joined = sums.join(prod, "product_id", "left")
    return joined.select(
        "product_id",
        "category",
        "_rev",
        "_qty",
        (F.col("base_cost") * F.col("_qty")).alias("_cost"),
        (F.col("_amt_both") - F.col("base_cost") * F.col("_qty_both")).alias("_profit"),
    )


def profit_summary(lines: DataFrame, products: DataFrame) -> DataFrame:
    t = profit_rows(lines, products).agg(
        F.coalesce(F.sum("_rev"), F.lit(0)).cast("double").alias("revenue"),
        F.coalesce(F.sum("_cost"), F.lit(0)).cast("double").alias("cost"),
        F.coalesce(F.sum("_profit"), F.lit(0)).cast("double").alias("profit"),
    )
    margin = F.when(F.col("revenue") > 0, F.col("profit") / F.col("revenue") * 100.0).otherwise(0.0)
    return t.select(
        "revenue",
        "cost",
        "profit",
        margin.alias("margin_pct"),
        F.when(margin >= 40, "exceptional")
        .when(margin >= 25, "strong")
        .when(margin >= 15, "good")
        .otherwise("low")
        .alias("band"),
    )


def category_costs(lines: DataFrame, products: DataFrame) -> DataFrame:
    per_cat = (
        profit_rows(lines, products)
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            round_half_even(F.coalesce(F.sum("_rev"), F.lit(0)), 2).alias("_r"),
            round_half_even(F.coalesce(F.sum("_cost"), F.lit(0)), 2).alias("_c"),
            round_half_even(F.coalesce(F.sum("_profit"), F.lit(0)), 2).alias("_p"),
            round_half_even(F.coalesce(F.sum("_qty"), F.lit(0)), 2).alias("_u"),
        )
    )
    margin = F.when(
        F.col("_r") != 0,
        round_half_even(F.col("_p").cast("decimal(38,10)") / F.col("_r") * 100, 1),
    )
    return per_cat.select(
        "category",
        F.col("_r").cast("double").alias("revenue"),
        F.col("_c").cast("double").alias("cost"),
        F.col("_p").cast("double").alias("profit"),
        F.col("_u").cast("double").alias("units"),
        margin.cast("double").alias("margin_pct"),
    )


def cost_summary(categories: DataFrame) -> DataFrame:
    top = F.min_by(
        "category", F.struct((-F.col("profit")).alias("p"), F.col("category").alias("c"))
    )
    t = categories.agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("total_cost"),
        F.avg("margin_pct").alias("avg_margin_pct"),
        top.alias("top_category"),
    )
    return t.select(
        "total_revenue",
        "total_cost",
        F.when(F.col("total_revenue") > 0, F.col("total_cost") / F.col("total_revenue") * 100.0)
        .otherwise(0.0)
        .alias("cost_ratio_pct"),
        "avg_margin_pct",
        "top_category",
    )


def category_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per category as stored; a repeated product id counts once per row."""
    prod = products.where(F.col("product_id").isNotNull() & F.col("category").isNotNull()).select(
        "product_id", "category"
    )
    per_product = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("total_amount").alias("_rev"))
    )
    return (
        per_product.join(prod, "product_id")
        .groupBy("category")
        .agg(F.coalesce(F.sum("_rev"), F.lit(0)).alias("_rev"))
    )


def sales_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    return category_revenue(lines, products).select(
        "category", F.col("_rev").cast("double").alias("revenue")
    )


def top_categories(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    top = category_revenue(lines, products).orderBy(F.desc("_rev"), F.asc("category")).limit(k)
    w = Window.orderBy(F.desc("_rev"), F.asc("category"))
    ranked = top.select(
        F.row_number().over(w).alias("rank"), "category", F.col("_rev").cast("double").alias("revenue")
    )
    share = ranked.agg(
        F.try_divide(F.max_by("revenue", -F.col("rank")), F.sum("revenue")).alias("_s")
    )
    return ranked.crossJoin(F.broadcast(share)).select(
        "rank", "category", "revenue", (F.col("_s") * 100.0).alias("leader_share_pct")
    )


def top_products(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    per_product = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("total_amount").alias("_rev"), F.count("total_amount").alias("line_count"))
        .select(
            "product_id",
            round_half_even(F.coalesce("_rev", F.lit(0)), 2).cast("double").alias("revenue"),
            "line_count",
            round_half_even(
                F.col("_rev").cast("decimal(38,10)") / F.col("line_count").cast("decimal(20,0)"), 2
            )
            .cast("double")
            .alias("avg_amount"),
        )
    )
    top = per_product.orderBy(F.desc("revenue"), F.asc("product_id")).limit(k)
    w = Window.orderBy(F.desc("revenue"), F.asc("product_id"))
    ranked = top.withColumn("rank", F.row_number().over(w))
    leaders = ranked.agg(
        F.min_by("rank", F.struct((-F.col("line_count")).alias("a"), F.col("rank").alias("b"))).alias("_vol"),
        F.min_by(
            "rank",
            F.struct(
                F.col("avg_amount").isNull().alias("z"),
                (-F.coalesce("avg_amount", F.lit(0.0))).alias("a"),
                F.col("rank").alias("b"),
            ),
        ).alias("_avg"),
    )
    named = product_display(ranked, products)
    return named.crossJoin(F.broadcast(leaders)).select(
        "rank",
        "product_id",
        "product_name",
        "revenue",
        "line_count",
        "avg_amount",
        (F.col("rank") == 1).alias("is_top_earner"),
        (F.col("rank") == F.col("_vol")).alias("is_volume_leader"),
        (F.col("rank") == F.col("_avg")).alias("is_highest_avg"),
    )


# ---------------------------------------------------------------- jobs
def _src(spark: SparkSession, source_dir: str) -> tuple[Sources, DataFrame]:
    src = Sources(spark, source_dir)
    return src, valid_lines(src.pos_transactions)


def line_profit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, lines = _src(spark, source_dir)
    return line_profit(lines, src.products)


def profit_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, lines = _src(spark, source_dir)
    return profit_summary(lines, src.products)


def category_costs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, lines = _src(spark, source_dir)
    return category_costs(lines, src.products)


def cost_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, lines = _src(spark, source_dir)
    return cost_summary(category_costs(lines, src.products))


def sales_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, lines = _src(spark, source_dir)
    return sales_by_category(lines, src.products)


def top_categories_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, lines = _src(spark, source_dir)
    return top_categories(lines, src.products)


def top_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, lines = _src(spark, source_dir)
    return top_products(lines, src.products)
