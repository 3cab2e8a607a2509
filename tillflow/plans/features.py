"""Feature and series jobs for forecasting.

The training rows (valid lines with a quantity) are split chronologically and
enriched once; every fitted statistic comes from the train part only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import features as fx
from tillflow.operators.clean import valid_lines
from tillflow.operators.enrich import enrich
from tillflow.operators.labels import left_join_nullsafe_skew
from tillflow.operators.series import (
    LAG_REACH,
    SEQUENCE_FEATURES,
    continued_lags,
    daily_units,
    future_dates,
    future_grid,
    lag_features,
    last_rows,
    line_windows,
    on_future_days,
    sequence_windows,
)
from tillflow.operators.split import chronological_split, training_rows
from tillflow.plans.stores import store_popularity
from tillflow.session import cut_lineage
from tillflow.sources.tables import Sources


def split_lines(src: Sources) -> DataFrame:
    """Valid lines with a quantity, numbered and split in time order."""
    return chronological_split(training_rows(valid_lines(src.pos_transactions)))


def enriched_split(src: Sources) -> DataFrame:
    return enrich(
        split_lines(src), src.customers, src.products, src.stores, src.locations,
        extra=("loaded_at", "position", "part", "y"),
    )


def enriched_all(src: Sources) -> DataFrame:
    return enrich(valid_lines(src.pos_transactions), src.customers, src.products, src.stores, src.locations)


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key, the smallest by all other columns in turn, so that joins keep one row per line."""
    rest = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.min(F.struct(*rest)).alias("row")).select(key, "row.*")


IDENTITY = ("transaction_id", "ts", "store_id", "product_id", "position", "part", "y")


COUNTS = ("store_popularity", "customer_frequency")


def with_counts(dim: DataFrame, train: DataFrame, key: str, name: str) -> DataFrame:
    """``dim`` with the training lines of each key, also of keys that it lacks."""
    return dim.where(F.col(key).isNotNull()).join(fx.key_counts(train, key, name), key, "full")


#: Features that a coming day has for every series alike; all others but the lags stay as they are from day to day.
DAY_FEATURES = (
    "year", "month", "day", "dayofweek", "quarter", "hour", "is_weekend", "is_month_start", "is_month_end",
    "is_business_hours", "hour_x_dayofweek",
)


def future_rows(series: DataFrame, lines: DataFrame, train: DataFrame, periods: int) -> DataFrame:
    """The rows of part ``future`` from which ``on_all_days`` makes one for every coming day of every series.

    These are the first days of each series, until its lags stop changing, and every
    day once without a series, at the usual hour of sale.  Such a row has no customer
    yet.  Positions below zero keep it apart from the sale lines.
    """
    hour = train.agg(F.coalesce(F.median(F.hour("ts")).cast("int"), F.lit(0)).alias("_hour"))
    numbered = cut_lineage(series.withColumn("_series", F.monotonically_increasing_id()))
    first = on_future_days(numbered, lines, periods).where(F.col("step") <= LAG_REACH + 1)
    days = future_dates(lines, periods * 30).withColumn("_series", F.lit(0).cast("long"))
    return first.unionByName(days, allowMissingColumns=True).crossJoin(F.broadcast(hour)).withColumns(
        {
            "ts": F.col("date") + F.make_dt_interval(hours="_hour"),
            "part": F.lit("future"),
            "position": -F.col("_series") * (periods * 30) - F.col("step"),
        }
    ).drop("_series", "_hour", "date", "step")


def on_all_days(features: DataFrame, periods: int) -> DataFrame:
    """Every coming day of every series, from the features of ``future_rows``.

    Features are computed for these few rows only; a day then takes its own
    from the row of that day and the rest from its series.
    """
    known = features.withColumn("_step", F.pmod(-F.col("position") - 1, F.lit(periods * 30)) + 1)
    days = known.where("store_id is null").select(F.col("_step").alias("_day"), "ts", *DAY_FEATURES)
    series = known.where("store_id is not null").drop("ts", *DAY_FEATURES)
    dated = series.join(F.broadcast(days), F.least("_day", F.lit(LAG_REACH + 1)) == F.col("_step"))
    placed = dated.withColumns({"position": F.col("position") + F.col("_step") - F.col("_day"), "part": F.lit("future")})
    return placed.select(*features.columns)


def feature_rows(src: Sources, scale: bool = True, periods: int = 0) -> DataFrame:
    """Leakage-free feature table: one row per enriched training row.

    Time, product, store, location, customer, lag and interaction features;
    medians, codes, frequency counts and scales fitted on the train part.
    With ``periods``, the ``future_rows`` of that many months to come follow, with
    features fitted in the same way.
    Only the joined lines and the small fitted tables are written.  All features
    of a row follow from these, so wide rows are neither shuffled nor kept.
    """
    sales = valid_lines(src.pos_transactions)
    columns = ("transaction_id", "ts", "store_id", "product_id", "customer_id", "quantity", "loaded_at")
    split = chronological_split(training_rows(sales.select(*columns)))
    train = split.where(F.col("part") == "train")
    # Written, these tables show their true size, and Spark broadcasts the small ones.
    products = one_per_key(src.products, "product_id").select("product_id", "category", "subcategory", "price", "base_cost")
    products = cut_lineage(products.where("product_id is not null"))
    stores = one_per_key(src.stores, "store_id").select("store_id", "store_type", "location_id", "store_area", "has_wifi", "has_ac")
    places = one_per_key(src.locations, "location_id").select("location_id", "store_city", "state", "country")
    stores = left_join_nullsafe_skew(stores, places, "location_id").drop("location_id")
    stores = cut_lineage(with_counts(stores, train, "store_id", "store_popularity"))
    customers = one_per_key(src.customers, "customer_id").select("customer_id", "gender", "age", "is_loyalty_program_member")
    customers = cut_lineage(with_counts(customers, train, "customer_id", "customer_frequency"))

    def described(rows: DataFrame) -> DataFrame:
        return left_join_nullsafe_skew(left_join_nullsafe_skew(rows, products, "product_id"), stores, "store_id")

    lagged = lag_features(split, extra=("customer_id", "position", "part", "y"), order=("position",)).drop("quantity")
    apart = split.where("store_id is null or product_id is null").drop("quantity", "loaded_at")
    lines = lagged.unionByName(apart, allowMissingColumns=True)
    rows = cut_lineage(described(left_join_nullsafe_skew(lines, customers, "customer_id")))
    if periods:
        coming = future_rows(described(continued_lags(sales)), sales, train, periods)
        rows = rows.unionByName(coming, allowMissingColumns=True)

    def training(df: DataFrame) -> DataFrame:
        return df.where(F.col("part") == "train")

    # Features made of these have a value wherever a training line has one.
    gaps = ["age", "price", "base_cost", "store_area", *COUNTS, *SEQUENCE_FEATURES]
    out = fx.fill_with(rows, cut_lineage(fx.medians(training(rows), gaps)), gaps)
    out = fx.with_margins(fx.with_bands(fx.calendar_features(out)))
    out = fx.interaction_features(fx.with_flags(out))
    cat_cols = (*fx.CATEGORICAL_COLUMNS, "price_band", "store_size_band", "age_group")
    out = fx.apply_vocabulary(out, cut_lineage(fx.fit_vocabulary(training(out), cat_cols)), cat_cols)
    last = (*COUNTS, *SEQUENCE_FEATURES)
    first = ("age", "price", "cost", "store_area", "has_wifi", "has_ac")
    feats = [*first, *fx.feature_columns(out, working=("y", "position", *first, *last)), *last]
    values = {c: F.col(c).cast("double") for c in feats}
    finite = {c: F.when(F.isnan(v) | (F.abs(v) == float("inf")), 0.0).otherwise(F.coalesce(v, F.lit(0.0))) for c, v in values.items()}
    filled = out.select(*IDENTITY, *[v.alias(c) for c, v in finite.items()])
    if scale:
        filled = fx.apply_standard_scale(filled, cut_lineage(fx.fit_standard_scale(training(filled), feats)), feats)
    return filled


def build_feature_matrix(src: Sources, scale: bool = True, periods: int = 0) -> DataFrame:
    """The feature table; with ``periods``, every day of that many months to come follows as part ``future``."""
    rows = feature_rows(src, scale, periods)
    if not periods:
        return rows
    coming = on_all_days(rows.where(F.col("part") == "future"), periods)
    return rows.where(F.col("part") != "future").unionByName(coming)


FUTURE_CALENDAR = (
    "year", "month", "day", "dayofweek", "quarter", "is_weekend", "is_month_start", "is_month_end",
)


def future_features(lines: DataFrame, periods: int = 6) -> DataFrame:
    """Feature rows for every future day of every series: lags, calendar and the store's line count."""
    series = continued_lags(lines).join(store_popularity(lines), "store_id")
    rows = fx.calendar_features(on_future_days(series, lines, periods), "date")
    lags = ("lag_1", "lag_7", "rolling_mean_7", "rolling_std_7")
    return rows.select("store_id", "product_id", "date", "step", *lags, *FUTURE_CALENDAR, "store_rows")


# ---------------------------------------------------------------- jobs
def calendar_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = valid_lines(Sources(spark, source_dir).pos_transactions)
    return fx.calendar_features(lines.select("transaction_id", "ts"))


def attribute_bands_job(spark: SparkSession, source_dir: str) -> DataFrame:
    e = enriched_all(Sources(spark, source_dir))
    return fx.attribute_bands(e).select("transaction_id", "price_band", "store_size_band", "age_group")


def margin_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    e = enriched_all(Sources(spark, source_dir))
    return fx.margin_features(e).select(
        "transaction_id", "price", "cost", "profit_margin", "markup_ratio", "profit_amount"
    )


def amenity_loyalty_flags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return fx.amenity_flags(enriched_all(src), src.customers).select(
        "transaction_id", "has_wifi", "has_ac", "loyalty_member"
    )


def interaction_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fx.interaction_features(enriched_all(Sources(spark, source_dir))).select(
        "transaction_id", "price_x_age", "area_x_wifi", "hour_x_dayofweek"
    )


def label_encode_job(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = enriched_split(Sources(spark, source_dir))
    return fx.fit_vocabulary(rows.where(F.col("part") == "train"))


def unseen_categories_job(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = enriched_split(Sources(spark, source_dir))
    return fx.unseen_categories(rows.where(F.col("part") == "train"), rows.where(F.col("part") != "train"))


def median_impute_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    train = enriched_split(src).where(F.col("part") == "train")
    return fx.impute_report(enriched_all(src), train)


def _filled_train(src: Sources) -> DataFrame:
    cols = list(fx.NUMERIC_FILL_COLUMNS)
    train = enriched_split(src).where(F.col("part") == "train")
    return fx.fill_with(train, fx.medians(train, cols), cols)


def standard_scale_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fx.fit_standard_scale(_filled_train(Sources(spark, source_dir)), list(fx.NUMERIC_FILL_COLUMNS))


def minmax_scale_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fx.fit_minmax(_filled_train(Sources(spark, source_dir)), list(fx.NUMERIC_FILL_COLUMNS))


def feature_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_feature_matrix(Sources(spark, source_dir))


def select_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The selected feature columns with their training-row profile (unscaled)."""
    m = build_feature_matrix(Sources(spark, source_dir), scale=False)
    feats = [c for c in m.columns if c not in IDENTITY]
    train = m.where(F.col("part") == "train")
    row = train.agg(*[F.avg(c).alias(c) for c in feats])
    return row.select(
        F.posexplode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("train_mean")) for c in feats]))
    ).select((F.col("pos") + 1).alias("position"), "col.column_name", "col.train_mean")


def daily_sales_series_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_units(valid_lines(Sources(spark, source_dir).pos_transactions))


def series_lag_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return lag_features(valid_lines(Sources(spark, source_dir).pos_transactions))


def chronological_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return split_lines(Sources(spark, source_dir)).select("transaction_id", "ts", "loaded_at", "position", "part")


def series_last_row_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return last_rows(valid_lines(Sources(spark, source_dir).pos_transactions))


def sequence_windows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequence_windows(daily_units(valid_lines(Sources(spark, source_dir).pos_transactions)), 10)


def future_grid_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return future_grid(valid_lines(Sources(spark, source_dir).pos_transactions), 6)


def future_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return future_features(valid_lines(Sources(spark, source_dir).pos_transactions))


def sequence_windows_inclusive_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return line_windows(valid_lines(Sources(spark, source_dir).pos_transactions))
