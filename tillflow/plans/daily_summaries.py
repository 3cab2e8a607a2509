"""Store figures for any date range from one small stored row per store and day.

Revenue and line counts of days add up.  Distinct customers and median amounts
don't, so each row keeps sketches that do: a HyperLogLog sketch of the customers
and a KLL sketch of the amounts.  A new date range reads the summaries only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.clean import valid_lines
from tillflow.session import new_run_dir
from tillflow.sources.tables import Sources

#: Days back from the last day, None for all days.
PRESETS = {"30": 30, "90": 90, "180": 180, "all": None}
SPRING = (dt.date(2024, 1, 1), dt.date(2024, 3, 31))


def daily_summaries(lines: DataFrame) -> DataFrame:
    """One row per store and day; lines without a store keep a row too, as they count for the last day."""
    return lines.groupBy("store_id", F.to_date("ts").alias("day")).agg(
        F.sum("total_amount").alias("revenue"),
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("customer_id").alias("customers"),
        F.kll_sketch_agg_double(F.col("total_amount").cast("double")).alias("amounts"),
    )


def range_figures(summaries: DataFrame, ranges: dict[str, tuple[dt.date, dt.date]], presets: dict[str, int | None] = PRESETS) -> DataFrame:
    """Figures of each store for named date ranges (both days included) and for presets counted back from the last day.

    ``customers`` is an estimate within about 2%; ``median_amount`` lies within
    about 2% of the middle rank and is null without any amount.
    """
    last = summaries.agg(F.max("day").alias("last"))
    day = lambda d: F.lit(d.isoformat()).cast("date")
    bounds = [(name, F.date_sub("last", days) if days is not None else day(dt.date.min), F.col("last")) for name, days in presets.items()]
    bounds += [(name, day(first), day(end)) for name, (first, end) in ranges.items()]
    named = F.array(*(F.struct(F.lit(n).alias("range_name"), a.alias("first"), b.alias("end")) for n, a, b in bounds))
    asked = F.broadcast(last.select(F.inline(named)))
    inside = summaries.where("store_id is not null").join(asked, F.col("day").between(F.col("first"), F.col("end")))
    merged = inside.groupBy("range_name", "store_id").agg(
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.sum("line_count").alias("line_count"),
        F.hll_union_agg("customers").alias("customers"),
        F.kll_merge_agg_double("amounts").alias("amounts"),
    )
    median = F.when(F.kll_sketch_get_n_double("amounts") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)))
    return merged.select("range_name", "store_id", "revenue", "line_count", F.hll_sketch_estimate("customers").alias("customers"), median.alias("median_amount"))


def date_range_figures_job(spark: SparkSession, source_dir: str, first: dt.date = SPRING[0], last: dt.date = SPRING[1]) -> DataFrame:
    """Writes the daily summaries once and answers every range from them."""
    path = new_run_dir(spark, "daily-summaries")
    daily_summaries(valid_lines(Sources(spark, source_dir).pos_transactions)).write.parquet(path)
    return range_figures(spark.read.parquet(path), {"custom": (first, last)})
