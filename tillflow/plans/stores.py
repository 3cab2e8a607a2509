"""Store reports: labels, efficiency, maturity, geography, rankings, access.

Every report aggregates sale lines by ``store_id`` first (a partial, map-side
aggregate, so a flagship store holding a tenth of the lines costs nothing
extra), then attaches labels to the per-store rows and, where stores sharing a
display name are merged, aggregates once more over that small table.  Scalars
over all stores (maxima, medians) are one-row aggregates cross-joined back
with a broadcast, never unpartitioned windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.numbers import round_half_even
from tillflow.functions.times import day_span
from tillflow.operators.clean import valid_lines
from tillflow.operators.labels import store_display
from tillflow.operators.ranking import quantile_columns
from tillflow.sources.tables import Sources


# ---------------------------------------------------------------- building blocks
def store_totals(lines: DataFrame) -> DataFrame:
    """Per non-null store_id: revenue sum, amount count and first/last time."""
    return (
        lines.where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            F.sum("total_amount").alias("_rev"),
            F.count("total_amount").alias("_n"),
            F.min("ts").alias("_first"),
            F.max("ts").alias("_last"),
        )
    )


def display_totals(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Store totals merged per display name (stores sharing a name add up)."""
    return (
        store_display(store_totals(lines), stores)
        .groupBy("store_display")
        .agg(
            F.sum("_rev").alias("_rev"),
            F.sum("_n").alias("_n"),
            F.min("_first").alias("_first"),
            F.max("_last").alias("_last"),
        )
    )


def label_stores(lines: DataFrame, stores: DataFrame) -> DataFrame:
    ids = lines.where(F.col("store_id").isNotNull()).select("store_id").distinct()
    return store_display(ids, stores).select(
        "store_id",
        F.coalesce("store_name", F.lit("Unknown Store")).alias("store_name"),
        "store_display",
    )


def store_efficiency(lines: DataFrame, stores: DataFrame) -> DataFrame:
    t = display_totals(lines, stores)
    base = t.select(
        "store_display",
        round_half_even(F.coalesce("_rev", F.lit(0)), 2).cast("double").alias("total_revenue"),
        F.col("_n").cast("long").alias("total_transactions"),
        round_half_even(
            F.col("_rev").cast("decimal(38,10)") / F.col("_n").cast("decimal(20,0)"), 2
        )
        .cast("double")
        .alias("avg_transaction"),
        (day_span("_first", "_last") + 1).alias("active_days"),
    )
    base = base.withColumn(
        "revenue_per_day", F.col("total_revenue") / F.col("active_days")
    ).withColumn("transactions_per_day", F.col("total_transactions") / F.col("active_days"))
    maxima = base.agg(
        F.max("revenue_per_day").alias("_m_rpd"),
        F.max("avg_transaction").alias("_m_avg"),
        F.max("transactions_per_day").alias("_m_tpd"),
    )
    score = 100.0 * (
        0.4 * F.try_divide("revenue_per_day", F.nullif("_m_rpd", F.lit(0.0)))
        + 0.3 * F.try_divide("avg_transaction", F.nullif("_m_avg", F.lit(0.0)))
        + 0.3 * F.try_divide("transactions_per_day", F.nullif("_m_tpd", F.lit(0.0)))
    )
    return (
        base.crossJoin(F.broadcast(maxima))
        .withColumn("efficiency_score", score)
        .drop("_m_rpd", "_m_avg", "_m_tpd")
    )


def efficiency_extremes(efficiency: DataFrame) -> DataFrame:
    scored = efficiency.where(F.col("efficiency_score").isNotNull()).select(
        "store_display", "efficiency_score"
    )
    top = scored.orderBy(F.desc("efficiency_score"), F.asc("store_display")).limit(3)
    bottom = scored.orderBy(F.asc("efficiency_score"), F.asc("store_display")).limit(3)
    w_top = Window.orderBy(F.desc("efficiency_score"), F.asc("store_display"))
    w_bot = Window.orderBy(F.asc("efficiency_score"), F.asc("store_display"))
    return top.select(
        F.lit("top").alias("side"), F.row_number().over(w_top).alias("rank"), "store_display", "efficiency_score"
    ).unionByName(
        bottom.select(
            F.lit("bottom").alias("side"), F.row_number().over(w_bot).alias("rank"), "store_display", "efficiency_score"
        )
    )


def store_maturity(lines: DataFrame, stores: DataFrame) -> DataFrame:
    t = display_totals(lines, stores)
    base = t.select(
        "store_display",
        F.coalesce(F.col("_rev"), F.lit(0)).cast("double").alias("revenue"),
        F.col("_n").cast("long").alias("line_count"),
        (F.col("_rev").cast("double") / F.col("_n")).alias("avg_amount"),
        F.col("_first").alias("first_sale"),
        F.col("_last").alias("last_sale"),
        (day_span("_first", "_last") + 1).alias("days_active"),
    ).withColumn("revenue_per_day", F.col("revenue") / F.col("days_active"))
    longest = base.agg(F.max("days_active").alias("_max_days"))
    return (
        base.crossJoin(F.broadcast(longest))
        .withColumn("maturity_pct", F.col("days_active") / F.col("_max_days") * 100.0)
        .drop("_max_days")
    )


def expansion_quadrants(maturity: DataFrame) -> DataFrame:
    edges = quantile_columns(
        maturity,
        [
            ("maturity_pct", 0.5, "median_maturity"),
            ("revenue_per_day", 0.5, "median_revenue_per_day"),
            ("revenue_per_day", 0.25, "p25_revenue_per_day"),
            ("revenue_per_day", 0.75, "p75_revenue_per_day"),
        ],
    )
    m, r = F.col("median_maturity"), F.col("median_revenue_per_day")
    x, y = F.col("maturity_pct"), F.col("revenue_per_day")
    quadrant = (
        F.when((x < m) & (y > r), "new_star")
        .when((x < m) & (y < r), "growth_potential")
        .when((x > m) & (y > r), "champion")
        .when((x > m) & (y < r), "optimize")
    )
    return (
        maturity.crossJoin(F.broadcast(edges))
        .select(
            "store_display",
            quadrant.alias("quadrant"),
            "median_maturity",
            "median_revenue_per_day",
            "p25_revenue_per_day",
            "p75_revenue_per_day",
        )
    )


def geo_performance(lines: DataFrame, stores: DataFrame, locations: DataFrame) -> DataFrame:
    per_store = store_display(store_totals(lines), stores).select(
        "store_id", "store_display", "_rev", "_n"
    )
    st = stores.where(F.col("store_id").isNotNull()).select(
        "store_id", F.col("store_name").alias("_joined_name"), "location_id"
    )
    loc = locations.select("location_id", "store_city", "state", "country")
    return (
        per_store.join(st, "store_id", "inner")
        .join(loc, "location_id", "inner")
        .select(
            "store_id",
            "store_display",
            F.col("_joined_name").alias("store_name"),
            "store_city",
            "state",
            "country",
            F.coalesce(F.col("_rev"), F.lit(0)).cast("double").alias("revenue"),
            F.col("_n").cast("long").alias("line_count"),
            (F.col("_rev").cast("double") / F.col("_n")).alias("avg_amount"),
        )
    )


def store_consistency(geo: DataFrame) -> DataFrame:
    by_rev = F.min_by(
        "store_display",
        F.struct((-F.col("revenue")).alias("a"), F.col("store_display").alias("b"), F.col("store_id").alias("c")),
    )
    # min_by orders nulls first; keep stores without a mean out of the pick.
    avg_pick = F.min_by(
        F.when(F.col("avg_amount").isNotNull(), F.col("store_display")),
        F.struct(
            F.when(F.col("avg_amount").isNotNull(), F.lit(0)).otherwise(F.lit(1)).alias("z"),
            F.coalesce(-F.col("avg_amount"), F.lit(0.0)).alias("a"),
            F.col("store_display").alias("b"),
            F.col("store_id").alias("c"),
        ),
    )
    mean = F.avg("revenue")
    return geo.agg(
        by_rev.alias("top_by_revenue"),
        avg_pick.alias("top_by_avg"),
        F.count(F.lit(1)).alias("store_count"),
        F.when(
            F.count(F.lit(1)) >= 2,
            F.when(mean > 0, (1 - F.stddev_samp("revenue") / mean) * 100.0).otherwise(0.0),
        ).alias("consistency_pct"),
    )


def top_stores(lines: DataFrame, stores: DataFrame, k: int = 10) -> DataFrame:
    t = display_totals(lines, stores).select(
        "store_display", F.coalesce("_rev", F.lit(0)).alias("_rev")
    )
    top = t.orderBy(F.desc("_rev"), F.asc("store_display")).limit(k)
    w = Window.orderBy(F.desc("_rev"), F.asc("store_display"))
    ranked = top.select(
        F.row_number().over(w).alias("rank"), "store_display", F.col("_rev").cast("double").alias("revenue")
    )
    ends = ranked.agg(
        F.max_by("revenue", "rank").alias("_last"),
        F.min_by("revenue", "rank").alias("_first"),
        F.count(F.lit(1)).alias("_k"),
    )
    gap = F.when(
        F.col("_k") >= 2,
        F.when(F.col("_last") > 0, (F.col("_first") - F.col("_last")) / F.col("_last") * 100.0).otherwise(0.0),
    )
    return ranked.crossJoin(F.broadcast(ends)).select(
        "rank", "store_display", "revenue", gap.alias("gap_pct")
    )


def best_store(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Top store name by revenue; lines count once per matching stores row."""
    per_id = (
        lines.where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.sum("total_amount").alias("_rev"))
    )
    named = per_id.join(
        stores.where(F.col("store_name").isNotNull()).select("store_id", "store_name"), "store_id"
    )
    per_name = named.groupBy("store_name").agg(F.coalesce(F.sum("_rev"), F.lit(0)).alias("_rev"))
    return per_name.orderBy(F.desc("_rev"), F.asc("store_name")).limit(1).select(
        "store_name", F.col("_rev").cast("double").alias("revenue")
    )


def store_popularity(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("store_rows"))
    )


def store_access(lines: DataFrame, grants: DataFrame) -> DataFrame:
    """What each user sees: owners every line, managers their granted stores."""
    users = grants.groupBy("username").agg(
        F.bool_or(F.col("role") == "business_owner").alias("is_owner")
    )
    everything = lines.agg(
        F.count(F.lit(1)).alias("_all_lines"),
        F.sum("total_amount").alias("_all_rev"),
    )
    per_store = (
        lines.where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("total_amount").alias("_rev"))
    )
    manager_stores = (
        grants.where((F.col("role") == "store_manager") & F.col("store_id").isNotNull())
        .select("username", "store_id")
        .distinct()
    )
    managed = (
        manager_stores.join(per_store, "store_id")
        .groupBy("username")
        .agg(F.sum("_lines").alias("_m_lines"), F.sum("_rev").alias("_m_rev"))
    )
    return (
        users.join(managed, "username", "left")
        .crossJoin(F.broadcast(everything))
        .select(
            "username",
            "is_owner",
            F.when(F.col("is_owner"), F.col("_all_lines"))
            .otherwise(F.coalesce("_m_lines", F.lit(0)))
            .cast("long")
            .alias("visible_lines"),
            F.coalesce(
                F.when(F.col("is_owner"), F.col("_all_rev")).otherwise(F.col("_m_rev")), F.lit(0)
            )
            .cast("double")
            .alias("visible_revenue"),
        )
    )


def visible_lines(lines: DataFrame, grants: DataFrame, username: str) -> DataFrame:
    """The valid lines one user may see (a semi join against the user's grants)."""
    mine = grants.where(F.col("username") == username)
    owner = mine.where(F.col("role") == "business_owner").limit(1)
    stores = mine.where((F.col("role") == "store_manager") & F.col("store_id").isNotNull()).select(
        "store_id"
    ).distinct()
    as_owner = lines.join(F.broadcast(owner.select(F.lit(1).alias("_o"))), how="left_semi")
    as_manager = lines.join(stores, "store_id", "left_semi").join(
        owner.select(F.lit(1).alias("_o")), how="left_anti"
    )
    return as_owner.unionByName(as_manager)


# ---------------------------------------------------------------- jobs
def _lines(spark: SparkSession, source_dir: str) -> tuple[Sources, DataFrame]:
    src = Sources(spark, source_dir)
    return src, valid_lines(src.pos_transactions)


def label_stores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, lines = _lines(spark, source_dir)
    return label_stores(lines, src.stores)


def store_efficiency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, lines = _lines(spark, source_dir)
    return store_efficiency(lines, src.stores)


def efficiency_extremes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, lines = _lines(spark, source_dir)
    return efficiency_extremes(store_efficiency(lines, src.stores))


def store_maturity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, lines = _lines(spark, source_dir)
    return store_maturity(lines, src.stores)


def expansion_quadrants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, lines = _lines(spark, source_dir)
    return expansion_quadrants(store_maturity(lines, src.stores))


def geo_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, lines = _lines(spark, source_dir)
    return geo_performance(lines, src.stores, src.locations)


def store_consistency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, lines = _lines(spark, source_dir)
    return store_consistency(geo_performance(lines, src.stores, src.locations))


def top_stores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, lines = _lines(spark, source_dir)
    return top_stores(lines, src.stores)


def best_store_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, lines = _lines(spark, source_dir)
    return best_store(lines, src.stores)


def store_popularity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, lines = _lines(spark, source_dir)
    return store_popularity(lines)


def store_access_filter_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src, lines = _lines(spark, source_dir)
    return store_access(lines, src.store_grants)


