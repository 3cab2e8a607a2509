"""Customer reports: lifetime value, segments, distribution and look-ups.

Sale lines are reduced to one row per customer before anything else, so the
hot corporate customer and the fifth of lines without a customer are folded by
map-side partial aggregation.  Quantiles over customers use the distributed
exact quantile helper (or ``percentile_approx`` in the approximate variant);
no step holds all customers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.times import day_span
from tillflow.operators.clean import valid_lines
from tillflow.operators.ranking import quantile_columns
from tillflow.sources.tables import Sources

SEGMENTS = ("Low", "Medium", "High", "Premium")


def customer_ltv(lines: DataFrame) -> DataFrame:
    per = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("total_amount").alias("_spent"),
            F.count("total_amount").alias("visits"),
            F.min("ts").alias("first_visit"),
            F.max("ts").alias("last_visit"),
        )
    )
    spent = F.coalesce(F.col("_spent"), F.lit(0)).cast("double")
    return per.select(
        "customer_id",
        spent.alias("total_spent"),
        "visits",
        F.when(F.col("visits") > 0, spent / F.col("visits")).alias("avg_spend"),
        "first_visit",
        "last_visit",
        (day_span("first_visit", "last_visit") + 1).alias("lifespan_days"),
        spent.alias("ltv"),
    )


def _segment(ltv, p25, p50, p75):
    return (
        F.when(ltv <= p25, "Low").when(ltv <= p50, "Medium").when(ltv <= p75, "High").otherwise("Premium")
    )


def ltv_segments(ltv: DataFrame) -> DataFrame:
    edges = quantile_columns(ltv, [("ltv", 0.25, "p25"), ("ltv", 0.5, "p50"), ("ltv", 0.75, "p75")])
    return ltv.crossJoin(F.broadcast(edges)).select(
        "customer_id",
        "ltv",
        _segment(F.col("ltv"), F.col("p25"), F.col("p50"), F.col("p75")).alias("segment"),
        "p25",
        "p50",
        "p75",
    )


def approx_ltv_segments(ltv: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Segments from ``percentile_approx`` edges (rank error at most n / accuracy)."""
    edges = ltv.agg(
        F.percentile_approx("ltv", [0.25, 0.5, 0.75], accuracy).alias("_e")
    ).select(*[F.col("_e")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))])
    counts = (
        ltv.crossJoin(F.broadcast(edges))
        .groupBy(_segment(F.col("ltv"), F.col("p25"), F.col("p50"), F.col("p75")).alias("segment"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    spark = ltv.sparkSession
    names = spark.createDataFrame([(s, i) for i, s in enumerate(SEGMENTS)], "segment string, _ord int")
    upper = (
        F.when(F.col("segment") == "Low", F.col("p25"))
        .when(F.col("segment") == "Medium", F.col("p50"))
        .when(F.col("segment") == "High", F.col("p75"))
    )
    return (
        names.crossJoin(F.broadcast(edges))
        .join(counts, "segment", "left")
        .select(
            "segment",
            upper.alias("upper_edge"),
            F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        )
    )


def ltv_histogram(ltv: DataFrame) -> DataFrame:
    stats = ltv.agg(
        F.count(F.lit(1)).alias("_n"), F.min("ltv").alias("_min"), F.max("ltv").alias("_max")
    ).select(
        "_min",
        F.least(F.lit(30), F.greatest(F.lit(10), (F.col("_n") / 10).cast("long"))).cast("int").alias("_k"),
        ((F.col("_max") - F.col("_min"))).alias("_range"),
    ).withColumn("_w", F.col("_range") / F.col("_k"))
    binned = F.when(F.col("_w") > 0, F.least(F.floor((F.col("ltv") - F.col("_min")) / F.col("_w")) + 1, F.col("_k"))).otherwise(1)
    counts = (
        ltv.crossJoin(F.broadcast(stats))
        .groupBy(binned.cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    bins = stats.where(F.col("_min").isNotNull()).select(
        "_min", "_w", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("bin")
    )
    return bins.join(counts, "bin", "left").select(
        "bin",
        (F.col("_min") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        (F.col("_min") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
    )


def ltv_distribution(ltv: DataFrame) -> DataFrame:
    med = quantile_columns(ltv, [("ltv", 0.5, "median_ltv")])
    mean = ltv.agg(F.avg("ltv").alias("mean_ltv"))
    r_mean = F.round(F.col("mean_ltv"), 6)
    r_med = F.round(F.col("median_ltv"), 6)
    return mean.crossJoin(med).select(
        "mean_ltv",
        "median_ltv",
        F.when(r_mean > r_med, "right-skewed").when(r_mean < r_med, "left-skewed").otherwise("symmetric").alias("shape"),
    )


def golden_customers(ltv: DataFrame) -> DataFrame:
    med = quantile_columns(ltv, [("visits", 0.5, "_mv"), ("avg_spend", 0.5, "_ms")])
    return (
        ltv.crossJoin(F.broadcast(med))
        .agg(
            F.count_if((F.col("visits") > F.col("_mv")) & (F.col("avg_spend") > F.col("_ms"))).alias("golden_count"),
            F.count(F.lit(1)).alias("customers"),
        )
        .select(
            "golden_count",
            "customers",
            F.when(F.col("customers") > 0, F.col("golden_count") / F.col("customers") * 100.0).alias(
                "golden_share_pct"
            ),
        )
    )


def ltv_insights(ltv: DataFrame) -> DataFrame:
    seg = ltv_segments(ltv).join(ltv.select("customer_id", "lifespan_days"), "customer_id")
    golden = golden_customers(ltv).select("golden_share_pct")
    t = seg.agg(
        F.count_if(F.col("segment") == "Premium").alias("premium_count"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(F.col("segment") == "Premium", F.col("ltv")).otherwise(0.0)).alias("_prem_ltv"),
        F.sum("ltv").alias("_all_ltv"),
        F.avg("lifespan_days").alias("avg_lifespan_days"),
    )
    prem_rev = F.when(F.col("_all_ltv") > 0, F.col("_prem_ltv") / F.col("_all_ltv") * 100.0).otherwise(0.0)
    return t.crossJoin(golden).select(
        "premium_count",
        F.when(F.col("_n") > 0, F.col("premium_count") / F.col("_n") * 100.0).alias("premium_share_pct"),
        prem_rev.alias("premium_revenue_share_pct"),
        "avg_lifespan_days",
        (prem_rev < 60).alias("low_premium_revenue"),
        (F.col("golden_share_pct") < 10).alias("low_golden"),
        (F.col("avg_lifespan_days") < 90).alias("short_lifespan"),
    )


def customer_line_counts(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("customer_rows"))
    )


def avg_age_by_city(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean age per city over sale lines: a customer weighs as many lines as it has."""
    per = customer_line_counts(lines).join(
        customers.select("customer_id", "age", "city"), "customer_id"
    )
    has_age = F.col("age").isNotNull()
    return (
        per.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(
            F.sum(F.when(has_age, F.col("age").cast("long") * F.col("customer_rows"))).alias("_s"),
            F.sum(F.when(has_age, F.col("customer_rows"))).alias("_w"),
        )
        .select("city", (F.col("_s") / F.col("_w")).alias("avg_age"))
    )


def buying_customers(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers rows whose id appears on some valid line."""
    ids = lines.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return customers.join(ids, "customer_id", "inner")


def oldest_customer(lines: DataFrame, customers: DataFrame) -> DataFrame:
    return (
        buying_customers(lines, customers)
        .where(F.col("age").isNotNull())
        .orderBy(F.desc("age"), F.asc("customer_id"))
        .limit(1)
        .select("customer_id", "customer_name", "age")
    )


def customers_of_age(lines: DataFrame, customers: DataFrame, age: int = 80) -> DataFrame:
    return (
        buying_customers(lines, customers.where(F.col("age") == age))
        .where(F.col("customer_name").isNotNull())
        .select("customer_name")
        .distinct()
    )


def sample_distinct(lines: DataFrame, customers: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """k distinct buyer names picked by a seeded hash order (same seed, same names)."""
    pool = (
        buying_customers(lines, customers)
        .where(F.col("customer_name").isNotNull())
        .select("customer_name")
        .distinct()
    )
    return (
        pool.orderBy(F.xxhash64(F.lit(int(seed)), F.col("customer_name")), F.col("customer_name"))
        .limit(int(k))
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: how many of its customers bought again, and their revenue."""
    month = F.trunc("ts", "month").alias("month")
    active = lines.where("customer_id is not null").groupBy("customer_id", month).agg(F.sum("total_amount").alias("spent"))
    # At most one row per month, however much a customer buys.
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = active.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.coalesce(F.sum("spent"), F.lit(0)).cast("double").alias("revenue")
    )
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers")))
    return cohorts.withColumn("cohort_size", size.over(Window.partitionBy("cohort_month"))).select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("month_no"),
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size") * 100).alias("retention_pct"),
        "revenue",
    )


# ---------------------------------------------------------------- jobs
def _src(spark: SparkSession, source_dir: str) -> tuple[Sources, DataFrame]:
    src = Sources(spark, source_dir)
    return src, valid_lines(src.pos_transactions)


def customer_ltv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_ltv(_src(spark, source_dir)[1])


def ltv_segments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ltv_segments(customer_ltv(_src(spark, source_dir)[1]))


def approx_ltv_segments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_ltv_segments(customer_ltv(_src(spark, source_dir)[1]))


def ltv_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ltv_histogram(customer_ltv(_src(spark, source_dir)[1]))


def ltv_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ltv_distribution(customer_ltv(_src(spark, source_dir)[1]))


def golden_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return golden_customers(customer_ltv(_src(spark, source_dir)[1]))


def ltv_insights_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ltv_insights(customer_ltv(_src(spark, source_dir)[1]))


def avg_age_by_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, lines = _src(spark, source_dir)
    return avg_age_by_city(lines, src.customers)


def oldest_customer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, lines = _src(spark, source_dir)
    return oldest_customer(lines, src.customers)


def customers_of_age_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, lines = _src(spark, source_dir)
    return customers_of_age(lines, src.customers, 80)


def customer_frequency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_line_counts(_src(spark, source_dir)[1])


def sample_distinct_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, lines = _src(spark, source_dir)
    return sample_distinct(lines, src.customers, 3, 42)


def cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_retention(_src(spark, source_dir)[1])
