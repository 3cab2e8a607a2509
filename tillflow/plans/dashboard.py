"""The whole dashboard refresh: clean once, filter once, write every report.

Valid lines are materialised once (a checkpoint in the shared folder) and all
reports read that copy, so the raw text times are parsed a single time per
refresh.  Each report is written as its own Parquet table under the run folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.clean import valid_lines
from tillflow.plans import customers as C
from tillflow.plans import finance as FI
from tillflow.plans import revenue as R
from tillflow.plans import stores as S
from tillflow.plans.explore import date_range_filter
from tillflow.session import cut_lineage, new_run_dir
from tillflow.sources.tables import Sources


def dashboard_reports(lines: DataFrame, src: Sources) -> dict[str, DataFrame]:
    months = R.monthly_performance(lines)
    ltv = C.customer_ltv(lines)
    efficiency = S.store_efficiency(lines, src.stores)
    maturity = S.store_maturity(lines, src.stores)
    geo = S.geo_performance(lines, src.stores, src.locations)
    categories = FI.category_costs(lines, src.products)
    return {
        "executive_kpis": R.executive_kpis(lines, src.stores, src.customers, src.employees),
        "revenue_trend": R.revenue_trend(lines),
        "latest_period_change": R.latest_period_change(R.revenue_trend(lines)),
        "customer_acquisition": R.customer_acquisition(lines),
        "weekday_performance": R.weekday_performance(lines),
        "quarterly_revenue": R.quarterly_revenue(lines),
        "monthly_seasonality": R.monthly_seasonality(lines),
        "monthly_performance": months,
        "monthly_growth": R.monthly_growth(months),
        "monthly_trendlines": R.monthly_trendlines(months),
        "revenue_acceleration": R.revenue_acceleration(months),
        "latest_month_kpis": R.latest_month_kpis(months),
        "top_categories": FI.top_categories(lines, src.products),
        "top_stores": S.top_stores(lines, src.stores),
        "top_products": FI.top_products(lines, src.products),
        "geo_performance": geo,
        "store_consistency": S.store_consistency(geo),
        "store_efficiency": efficiency,
        "efficiency_extremes": S.efficiency_extremes(efficiency),
        "profit_summary": FI.profit_summary(lines, src.products),
        "category_costs": categories,
        "cost_summary": FI.cost_summary(categories),
        "store_maturity": maturity,
        "expansion_quadrants": S.expansion_quadrants(maturity),
        "customer_ltv": ltv,
        "ltv_segments": C.ltv_segments(ltv),
        "ltv_histogram": C.ltv_histogram(ltv),
        "ltv_distribution": C.ltv_distribution(ltv),
        "golden_customers": C.golden_customers(ltv),
        "ltv_insights": C.ltv_insights(ltv),
    }


def dashboard_refresh(
    spark: SparkSession,
    source_dir: str,
    run_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Writes every report table; returns (report, path, rows)."""
    src = Sources(spark, source_dir)
    lines = valid_lines(src.pos_transactions)
    if start is not None and end is not None:
        lines = date_range_filter(lines, start, end)
    lines = cut_lineage(lines)
    manifest = []
    for name, df in dashboard_reports(lines, src).items():
        path = f"{run_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        manifest.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(manifest, "report string, path string, rows bigint")


def dashboard_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard_refresh(spark, source_dir, new_run_dir(spark, "dashboard"))
