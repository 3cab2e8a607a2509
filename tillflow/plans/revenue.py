"""Revenue over time: headline figures, growth, trends, seasonality, months.

Time reports first reduce sale lines to one row per day (or month) with a
partial aggregate, then work on that table, whose size is bounded by the time
span of the data rather than by the number of lines.  Windows over months or
periods are therefore small; no window ever runs over sale lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.times import day_span, weekday_no, week_label, week_start
from tillflow.operators.clean import valid_lines
from tillflow.sources.tables import Sources


def _amount_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("total_amount").isNotNull())


# ---------------------------------------------------------------- growth and KPIs
def period_growth(lines: DataFrame, days: int = 30) -> DataFrame:
    amt = _amount_lines(lines).select("ts", "total_amount")
    anchor = amt.agg(F.max("ts").alias("max_ts"), F.count(F.lit(1)).alias("_lines"))
    d1 = F.expr(f"INTERVAL {int(days)} DAYS")
    d2 = F.expr(f"INTERVAL {2 * int(days)} DAYS")
    m = F.col("max_ts")
    sums = amt.crossJoin(F.broadcast(anchor)).agg(
        F.sum(F.when(F.col("ts") >= m - d1, F.col("total_amount"))).alias("_cur"),
        F.sum(
            F.when((F.col("ts") >= m - d2) & (F.col("ts") < m - d1), F.col("total_amount"))
        ).alias("_prev"),
    )
    cur = F.coalesce(F.col("_cur"), F.lit(0)).cast("double")
    prev = F.coalesce(F.col("_prev"), F.lit(0)).cast("double")
    return anchor.crossJoin(sums).select(
        "max_ts",
        cur.alias("current_revenue"),
        prev.alias("previous_revenue"),
        F.when((F.col("_lines") < 2) | (prev <= 0), 0.0)
        .otherwise((cur - prev) / prev * 100.0)
        .alias("growth_pct"),
    )


def executive_kpis(
    lines: DataFrame, stores: DataFrame, customers: DataFrame, employees: DataFrame
) -> DataFrame:
    totals = lines.agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("total_revenue"),
        F.count(F.lit(1)).alias("line_count"),
    )
    counts = (
        stores.agg(F.count(F.lit(1)).alias("store_rows"))
        .crossJoin(customers.agg(F.count(F.lit(1)).alias("customer_rows")))
        .crossJoin(employees.agg(F.count(F.lit(1)).alias("employee_rows")))
    )
    growth = period_growth(lines, 30).select("growth_pct")
    return (
        totals.crossJoin(counts)
        .crossJoin(growth)
        .select(
            "total_revenue",
            "line_count",
            F.when(F.col("line_count") > 0, F.col("total_revenue") / F.col("line_count"))
            .otherwise(0.0)
            .alias("revenue_per_line"),
            "store_rows",
            "customer_rows",
            "employee_rows",
            "growth_pct",
        )
    )


# ---------------------------------------------------------------- trends
def daily_totals(lines: DataFrame) -> DataFrame:
    """One row per day: revenue, line count and first/last time of the day."""
    return (
        _amount_lines(lines)
        .groupBy(F.to_date("ts").alias("day"))
        .agg(
            F.sum("total_amount").alias("_rev"),
            F.count(F.lit(1)).alias("_n"),
            F.min("ts").alias("_first"),
            F.max("ts").alias("_last"),
        )
    )


def revenue_trend(lines: DataFrame) -> DataFrame:
    days = daily_totals(lines)
    span = days.agg(day_span(F.min("_first"), F.max("_last")).alias("_span"))
    grain = (
        F.when(F.col("_span") <= 90, "day").when(F.col("_span") <= 730, "week").otherwise("month")
    )
    g = days.crossJoin(F.broadcast(span)).withColumn("grain", grain)
    start = (
        F.when(F.col("grain") == "day", F.col("day"))
        .when(F.col("grain") == "week", week_start("day"))
        .otherwise(F.trunc("day", "month"))
    )
    label = (
        F.when(F.col("grain") == "day", F.date_format("day", "yyyy-MM-dd"))
        .when(F.col("grain") == "week", week_label("day"))
        .otherwise(F.date_format("day", "yyyy-MM"))
    )
    return (
        g.groupBy("grain", start.alias("period_start"), label.alias("period_label"))
        .agg(
            F.sum("_rev").cast("double").alias("revenue"),
            F.sum("_n").cast("long").alias("line_count"),
        )
    )


def latest_period_change(trend: DataFrame) -> DataFrame:
    last_two = trend.orderBy(F.desc("period_start")).limit(2)
    pair = last_two.agg(
        F.count(F.lit(1)).alias("_k"),
        F.max_by("grain", "period_start").alias("grain"),
        F.max_by("period_label", "period_start").alias("last_label"),
        F.min_by("period_label", "period_start").alias("previous_label"),
        F.max_by("revenue", "period_start").alias("last_revenue"),
        F.min_by("revenue", "period_start").alias("previous_revenue"),
    ).where(F.col("_k") == 2)
    change = F.when(
        F.col("previous_revenue") > 0,
        (F.col("last_revenue") - F.col("previous_revenue")) / F.col("previous_revenue") * 100.0,
    ).otherwise(0.0)
    return pair.select(
        "grain",
        "last_label",
        "previous_label",
        "last_revenue",
        "previous_revenue",
        change.alias("change_pct"),
        F.when(change > 0, "growing").otherwise("declining").alias("trend"),
    )


def customer_acquisition(lines: DataFrame) -> DataFrame:
    firsts = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    )
    span = firsts.agg(day_span(F.min("_first"), F.max("_last")).alias("_span"))
    label = F.when(F.col("_span") <= 90, F.date_format("_first", "yyyy-MM-dd")).otherwise(
        F.date_format("_first", "yyyy-MM")
    )
    periods = (
        firsts.crossJoin(F.broadcast(span))
        .groupBy(label.alias("period_label"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )
    mean = periods.agg(F.avg("new_customers").alias("avg_new_customers"))
    return periods.crossJoin(F.broadcast(mean))


# ---------------------------------------------------------------- seasonality
def weekday_performance(lines: DataFrame) -> DataFrame:
    per_day = (
        _amount_lines(lines)
        .groupBy(weekday_no("ts").alias("weekday_no"), F.date_format("ts", "EEEE").alias("weekday"))
        .agg(
            F.avg("total_amount").cast("double").alias("avg_amount"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )
    # At most seven rows: a window without partitioning is bounded here.
    w = Window.orderBy(F.desc("avg_amount"), F.asc("weekday_no"))
    return per_day.withColumn("is_best", F.row_number().over(w) == 1)


def quarterly_revenue(lines: DataFrame) -> DataFrame:
    per_q = (
        _amount_lines(lines)
        .groupBy(F.quarter("ts").alias("quarter"))
        .agg(F.sum("total_amount").cast("double").alias("revenue"))
    )
    w = Window.orderBy(F.desc("revenue"), F.asc("quarter"))
    return per_q.withColumn("is_peak", F.row_number().over(w) == 1)


def monthly_seasonality(lines: DataFrame) -> DataFrame:
    return (
        _amount_lines(lines)
        .groupBy(F.month("ts").alias("month"))
        .agg(
            F.avg("total_amount").cast("double").alias("avg_amount"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


# ---------------------------------------------------------------- months
def monthly_performance(lines: DataFrame) -> DataFrame:
    amount = F.col("total_amount")
    per_month = lines.groupBy(F.trunc(F.to_date("ts"), "month").alias("month")).agg(
        F.coalesce(F.sum(amount), F.lit(0)).cast("double").alias("revenue"),
        F.count(amount).alias("line_count"),
        F.avg(amount).cast("double").alias("avg_ticket"),
        F.stddev_samp(amount.cast("double")).alias("revenue_std"),
        F.count_distinct("ts").alias("distinct_timestamps"),
    )
    vol = F.when(F.col("revenue") != 0, F.col("revenue_std") / F.col("revenue") * 100.0)
    return per_month.select(
        "month",
        F.date_format("month", "yyyy-MM").alias("month_label"),
        "revenue",
        "line_count",
        "avg_ticket",
        "revenue_std",
        "distinct_timestamps",
        vol.alias("volatility_pct"),
        F.when(vol > 20, "high").when(vol > 10, "medium").when(vol.isNotNull(), "low").alias(
            "volatility_band"
        ),
    )


def _months() -> Window:
    return Window.orderBy("month")


def monthly_growth(months: DataFrame) -> DataFrame:
    prev = F.lag("revenue").over(_months())
    return months.select(
        "month",
        "month_label",
        "revenue",
        F.when(prev != 0, (F.col("revenue") - prev) / prev * 100.0).alias("growth_pct"),
    )


def monthly_trendlines(months: DataFrame) -> DataFrame:
    numbered = months.withColumn("x", (F.row_number().over(_months()) - 1).cast("int"))
    fit = numbered.agg(
        F.regr_slope("revenue", "x").alias("revenue_slope"),
        F.regr_intercept("revenue", "x").alias("revenue_intercept"),
        F.regr_slope("avg_ticket", "x").alias("ticket_slope"),
        F.regr_intercept("avg_ticket", "x").alias("ticket_intercept"),
    )
    return numbered.crossJoin(F.broadcast(fit)).select(
        "month_label",
        "x",
        "revenue",
        (F.col("revenue_intercept") + F.col("revenue_slope") * F.col("x")).alias("revenue_fit"),
        "avg_ticket",
        (F.col("ticket_intercept") + F.col("ticket_slope") * F.col("x")).alias("avg_ticket_fit"),
        "revenue_slope",
        "revenue_intercept",
        "ticket_slope",
        "ticket_intercept",
    )


def _gradient(c: str) -> F.Column:
    x = F.col(c)
    nxt = F.lead(c).over(_months())
    prv = F.lag(c).over(_months())
    return F.coalesce((nxt - prv) / 2.0, nxt - x, x - prv)


def revenue_acceleration(months: DataFrame) -> DataFrame:
    n = months.agg(F.count(F.lit(1)).alias("_n"))
    v = months.select("month", "month_label", "revenue").withColumn("velocity", _gradient("revenue"))
    a = v.withColumn("acceleration", _gradient("velocity"))
    return (
        a.crossJoin(F.broadcast(n))
        .where(F.col("_n") >= 3)
        .select("month_label", "revenue", "velocity", "acceleration")
    )


def latest_month_kpis(months: DataFrame) -> DataFrame:
    growth = monthly_growth(months)
    last = (
        months.select("month", "line_count")
        .join(growth, "month")
        .orderBy(F.desc("month"))
        .limit(1)
    )
    vol = months.agg(F.avg("volatility_pct").alias("avg_volatility_pct"))
    return last.crossJoin(F.broadcast(vol)).select(
        "month_label", "revenue", "growth_pct", "line_count", "avg_volatility_pct"
    )


# ---------------------------------------------------------------- jobs
def _src(spark: SparkSession, source_dir: str) -> tuple[Sources, DataFrame]:
    src = Sources(spark, source_dir)
    return src, valid_lines(src.pos_transactions)


def executive_kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, lines = _src(spark, source_dir)
    return executive_kpis(lines, src.stores, src.customers, src.employees)


def period_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return period_growth(_src(spark, source_dir)[1], 30)


def revenue_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_trend(_src(spark, source_dir)[1])


def latest_period_change_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_period_change(revenue_trend(_src(spark, source_dir)[1]))


def customer_acquisition_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_acquisition(_src(spark, source_dir)[1])


def weekday_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekday_performance(_src(spark, source_dir)[1])


def quarterly_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarterly_revenue(_src(spark, source_dir)[1])


def monthly_seasonality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_seasonality(_src(spark, source_dir)[1])


def monthly_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_performance(_src(spark, source_dir)[1])


def monthly_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_growth(monthly_performance(_src(spark, source_dir)[1])).drop("month")


def monthly_trendlines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_trendlines(monthly_performance(_src(spark, source_dir)[1]))


def revenue_acceleration_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_acceleration(monthly_performance(_src(spark, source_dir)[1]))


def latest_month_kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_month_kpis(monthly_performance(_src(spark, source_dir)[1]))

