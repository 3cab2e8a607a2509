"""Cleaning, filters, the enriched table and the assistant's exploration helpers.

These jobs back the data assistant: the enriched sales table it queries, the
one-row summaries it is given, the value look-ups its generated queries use,
and the filters and input checks shared by the dashboard and forecasting.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.times import event_time
from tillflow.operators.clean import invalid_lines, valid_lines
from tillflow.operators.enrich import enrich
from tillflow.operators.ranking import quantile_columns
from tillflow.session import new_run_dir
from tillflow.sources.export import validate_export, write_csv
from tillflow.sources.tables import Sources


# ---------------------------------------------------------------- cleaning and filters
def clean_transactions(raw: DataFrame, quarantine_path: str) -> DataFrame:
    """Valid lines; unreadable lines are written unchanged to ``quarantine_path``."""
    invalid_lines(raw).write.mode("errorifexists").parquet(quarantine_path)
    return valid_lines(raw)


def date_range_filter(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """start <= date(ts) <= end, written as a range on ts so it can be pushed down."""
    lo = F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    return lines.where((F.col("ts") >= lo) & (F.col("ts") < hi))


def date_preset_filter(lines: DataFrame, preset: int | str = 30) -> DataFrame:
    """Lines of the last ``preset`` days before the data's own last date, or all."""
    if str(preset) == "all":
        return lines
    last = lines.agg(F.max(F.to_date("ts")).alias("_dmax"))
    bound = F.date_sub(F.col("_dmax"), int(preset))
    return (
        lines.crossJoin(F.broadcast(last))
        .where(F.to_date("ts") >= bound)
        .drop("_dmax")
    )


def filter_coverage(raw: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    t = event_time("ts")
    lo, hi = F.lit(start), F.lit(end)
    kept = t.isNotNull() & (F.to_date(t) >= lo) & (F.to_date(t) <= hi)
    return raw.agg(
        F.count_if(kept).alias("kept_rows"), F.count(F.lit(1)).alias("total_rows")
    ).select(
        "kept_rows",
        "total_rows",
        F.when(F.col("total_rows") > 0, F.col("kept_rows") / F.col("total_rows") * 100.0)
        .otherwise(0.0)
        .alias("kept_pct"),
    )


def validate_training_input(
    raw: DataFrame, time_col: str = "ts", target: str = "quantity", min_rows: int = 10
) -> DataFrame:
    t = event_time(time_col)
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(t.isNull()).alias("bad_time_rows"),
        F.count_if(F.col(target).isNull()).alias("null_target_rows"),
        F.count_if(t.isNotNull() & F.col(target).isNotNull()).alias("usable_rows"),
    ).withColumn("is_valid", F.col("usable_rows") >= min_rows)


# ---------------------------------------------------------------- summaries
def business_summary(enriched: DataFrame) -> DataFrame:
    return enriched.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_amount").cast("double").alias("total_amount"),
        F.avg("total_amount").cast("double").alias("mean_amount"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_name").alias("product_names"),
        F.count_distinct("store_name").alias("store_names"),
        F.count_distinct("store_city").alias("store_cities"),
    )


def approx_business_summary(enriched: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Distinct counts by HyperLogLog++ (standard error ``rsd``), sums exact."""
    return enriched.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_amount").cast("double").alias("total_amount"),
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
        F.approx_count_distinct("product_name", rsd).alias("product_names"),
        F.approx_count_distinct("store_name", rsd).alias("store_names"),
        F.approx_count_distinct("store_city", rsd).alias("store_cities"),
    )


def _distinct_with_null(c: str) -> F.Column:
    return F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))


def quick_stats(enriched: DataFrame) -> DataFrame:
    return enriched.agg(
        F.sum("total_amount").cast("double").alias("total_sales"),
        _distinct_with_null("transaction_id").cast("long").alias("transactions"),
        _distinct_with_null("customer_id").cast("long").alias("customers"),
        _distinct_with_null("product_name").cast("long").alias("product_names"),
    )


def dataset_profile(lines: DataFrame, target: str = "quantity") -> DataFrame:
    rows = lines.where(F.col(target).isNotNull()).withColumn("_y", F.col(target).cast("double"))
    basic = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("product_id").alias("products"),
        F.avg("_y").alias("target_mean"),
        F.stddev_samp("_y").alias("target_std"),
        F.min("_y").alias("target_min"),
        F.max("_y").alias("target_max"),
    )
    q = quantile_columns(
        rows, [("_y", 0.25, "target_p25"), ("_y", 0.5, "target_median"), ("_y", 0.75, "target_p75")]
    )
    return basic.crossJoin(q).select(
        "rows", "first_ts", "last_ts", "stores", "products", "target_mean", "target_std",
        "target_min", "target_p25", "target_median", "target_p75", "target_max",
    )


def value_counts(
    lines: DataFrame, column: str = "payment_method", allowed: Sequence[str] | None = None, limit: int = 10
) -> DataFrame:
    vals = lines.where(F.col(column).isNotNull())
    if allowed is not None:
        vals = vals.where(F.col(column).isin(list(allowed)))
    counts = vals.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.desc("count"), F.asc("value")).limit(int(limit))
    w = Window.orderBy(F.desc("count"), F.asc("value"))
    return top.select(F.row_number().over(w).alias("rank"), "value", "count")


def distinct_values(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("store_id", "product_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


DEFAULT_QUESTION = (
    "SELECT category, SUM(total_amount) AS revenue, COUNT(*) AS lines "
    "FROM {enriched} WHERE category IS NOT NULL GROUP BY category"
)


def adhoc_query(spark: SparkSession, enriched: DataFrame, sql: str = DEFAULT_QUESTION) -> DataFrame:
    """Runs a caller's SQL with ``{enriched}`` bound to the enriched table."""
    return spark.sql(sql, enriched=enriched)


# ---------------------------------------------------------------- enriched export
def enriched_table(src: Sources) -> DataFrame:
    return enrich(
        valid_lines(src.pos_transactions), src.customers, src.products, src.stores, src.locations
    )


def export_enriched(spark: SparkSession, enriched: DataFrame, run_dir: str) -> tuple[DataFrame, str]:
    """Writes the enriched rows as Parquet (for later jobs) and as CSV.

    Returns the enriched table read back from Parquet and the CSV folder.
    """
    table_path = f"{run_dir}/enriched.parquet"
    csv_path = f"{run_dir}/enriched.csv"
    enriched.write.mode("errorifexists").parquet(table_path)
    kept = spark.read.parquet(table_path)
    write_csv(kept, csv_path)
    return kept, csv_path


# ---------------------------------------------------------------- jobs
def _src(spark: SparkSession, source_dir: str) -> tuple[Sources, DataFrame]:
    src = Sources(spark, source_dir)
    return src, valid_lines(src.pos_transactions)


TEST_RANGE = (dt.date(2024, 1, 1), dt.date(2024, 3, 31))


def clean_transactions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return clean_transactions(src.pos_transactions, new_run_dir(spark, "quarantine") + "/pos_transactions")


def date_range_filter_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return date_range_filter(_src(spark, source_dir)[1], *TEST_RANGE)


def date_preset_filter_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return date_preset_filter(_src(spark, source_dir)[1], 30)


def filter_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return filter_coverage(Sources(spark, source_dir).pos_transactions, *TEST_RANGE)


def validate_training_input_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return validate_training_input(Sources(spark, source_dir).pos_transactions)


def business_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return business_summary(enriched_table(Sources(spark, source_dir)))


def approx_business_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_business_summary(enriched_table(Sources(spark, source_dir)))


def quick_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quick_stats(enriched_table(Sources(spark, source_dir)))


def dataset_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dataset_profile(_src(spark, source_dir)[1])


def value_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return value_counts(_src(spark, source_dir)[1])


def distinct_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_values(_src(spark, source_dir)[1])


def adhoc_query_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return adhoc_query(spark, enriched_table(Sources(spark, source_dir)))


def enriched_export_job(spark: SparkSession, source_dir: str) -> DataFrame:
    kept, _ = export_enriched(spark, enriched_table(Sources(spark, source_dir)), new_run_dir(spark, "enriched_export"))
    return kept


def validate_export_job(spark: SparkSession, source_dir: str) -> DataFrame:
    kept, csv_path = export_enriched(
        spark, enriched_table(Sources(spark, source_dir)), new_run_dir(spark, "enriched_export")
    )
    return validate_export(spark, csv_path, kept.columns)
