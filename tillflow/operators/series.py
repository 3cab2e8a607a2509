"""Store × product series: daily units, lags, last rows, windows, future dates.

A series is a (store_id, product_id) pair.  Row-level lag features use one
window per series, ordered by (ts, transaction_id, loaded_at).  Where a series
is too long for one task, its lines are numbered and cut into blocks that carry
the few lines before them, so a window never needs the whole series.  Per
series reductions (the last line) are aggregates with ``max_by`` and so are
partially computed map-side; the daily table is bounded by series × days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillflow.operators.ranking import global_positions
from tillflow.session import python_partitions

SERIES = ("store_id", "product_id")
LINE_ORDER = ("ts", "transaction_id", "loaded_at")
LAG_REACH = 7  # earlier lines that the lag features of a line look at
BLOCK_LINES = 1_000_000  # lines of one series that one task may sort
SEQUENCE_FEATURES = ("lag_1", "lag_7", "rolling_mean_7", "rolling_std_7")


def series_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())


def series_frames(
    lines: DataFrame, reach: int, block: int = BLOCK_LINES, order: tuple[str, ...] = LINE_ORDER
) -> tuple[DataFrame, WindowSpec]:
    """The lines of all series and the window in which each sees its ``reach`` earlier lines.

    Adds ``_place`` (from 1 in the series), ``_length`` (lines of the series) and
    ``_own``, false for lines that are only there for a later block to look at.
    """
    rows = series_lines(lines)
    lengths = rows.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("_length"))
    longest = lengths.agg(F.max("_length")).first()[0] or 0
    if longest <= block:
        series = Window.partitionBy(*SERIES)
        window = series.orderBy(*order)
        added = {
            "_place": F.row_number().over(window).cast("long"),
            "_length": F.count(F.lit(1)).over(series),
            "_own": F.lit(True),
        }
        return rows.withColumns(added), window
    numbered = global_positions(rows, [*SERIES, *order], "_row")
    starts = numbered.groupBy(*SERIES).agg(F.min("_row").alias("_start"), F.count(F.lit(1)).alias("_length"))
    placed = numbered.join(starts, list(SERIES)).withColumn("_place", F.col("_row") - F.col("_start") + 1)
    home = F.floor((F.col("_place") - 1) / block)
    seen_later = (F.col("_place") - 1) % block >= block - reach
    blocks = F.explode(F.when(seen_later, F.array(home, home + 1)).otherwise(F.array(home)))
    cut = placed.withColumn("_block", blocks).withColumn("_own", F.col("_block") == home)
    return cut.drop("_row", "_start"), Window.partitionBy(*SERIES, "_block").orderBy("_place")


def lag_columns(window: WindowSpec, target: str = "quantity") -> dict[str, Column]:
    """lag_1, lag_7 and the trailing 7-row mean / sample std, current row excluded."""
    y = F.col(target).cast("double")
    prior = window.rowsBetween(-LAG_REACH, -1)
    return {
        "lag_1": F.lag(y, 1).over(window),
        "lag_7": F.lag(y, LAG_REACH).over(window),
        "rolling_mean_7": F.avg(y).over(prior),
        "rolling_std_7": F.stddev_samp(y).over(prior),
    }


def lag_features(
    lines: DataFrame,
    target: str = "quantity",
    extra: tuple[str, ...] = (),
    block: int = BLOCK_LINES,
    order: tuple[str, ...] = LINE_ORDER,
) -> DataFrame:
    """Every line of a series with its lag features.

    ``extra`` names further columns of the lines to carry along.
    """
    rows, window = series_frames(lines, LAG_REACH, block, order)
    lags = [c.alias(name) for name, c in lag_columns(window, target).items()]
    columns = ("transaction_id", "store_id", "product_id", "ts", F.col(target).cast("double").alias("quantity"))
    return rows.select(*columns, *lags, *extra, "_own").where("_own").drop("_own")


def line_windows(lines: DataFrame, length: int = 10, block: int = BLOCK_LINES) -> DataFrame:
    """Per line, the lag features of the lines that end with it, oldest first, and its quantity as label.

    A window holds ``length`` lines, or a third of a shorter series, but at least 2.
    """
    rows, window = series_frames(lines, LAG_REACH + length - 1, block)
    featured = rows.withColumns(lag_columns(window))
    features = F.array(*[F.coalesce(c, F.lit(0.0)) for c in SEQUENCE_FEATURES])
    size = F.greatest(F.least(F.lit(length), F.floor(F.col("_length") / 3)), F.lit(2)).cast("int")
    recent = F.collect_list("_features").over(window.rowsBetween(1 - max(length, 2), 0))
    found = featured.withColumn("_features", features).withColumns({"_size": size, "_recent": recent})
    return found.where("_own and _place >= _size").select(
        *SERIES,
        F.col("_place").alias("position"),
        "transaction_id",
        F.slice("_recent", -F.col("_size"), F.col("_size")).alias("window"),
        F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)).alias("label"),
    )


def last_rows(lines: DataFrame) -> DataFrame:
    """The latest line of each series by (ts, transaction_id, loaded_at)."""
    order = F.struct(*[F.col(c) for c in LINE_ORDER])
    row = F.struct(
        "transaction_id", "ts", "quantity", "total_amount", "customer_id", "loaded_at"
    )
    return (
        series_lines(lines)
        .groupBy(*SERIES)
        .agg(F.max_by(row, order).alias("_r"))
        .select(
            *SERIES,
            "_r.transaction_id",
            "_r.ts",
            "_r.quantity",
            F.col("_r.total_amount").cast("double").alias("total_amount"),
            "_r.customer_id",
            "_r.loaded_at",
        )
    )


def units_of_sale_days(lines: DataFrame, target: str = "quantity") -> DataFrame:
    """Units of each series on the days with lines.  Most series sell on few days, so this is far smaller than ``daily_units``."""
    s = series_lines(lines).withColumn("day", F.to_date("ts")).where("day is not null")
    return s.groupBy(*SERIES, "day").agg(F.coalesce(F.sum(F.col(target).cast("double")), F.lit(0.0)).alias("units"))


def daily_units(lines: DataFrame, target: str = "quantity") -> DataFrame:
    """Every day from a series' first to last line, units summed (0 on empty days).

    Each day with sales brings the empty days up to the next one, so only days
    with sales are shuffled and the result stays partitioned by series, in as
    many parts as Python steps need.
    """
    sums = units_of_sale_days(lines, target).withColumnRenamed("units", "_u")
    following = F.lead("day").over(Window.partitionBy(*SERIES).orderBy("day"))
    spread = sums.repartition(python_partitions(lines.sparkSession), *SERIES)
    spans = spread.withColumn("_end", F.coalesce(F.date_sub(following, 1), "day"))
    days = spans.select(*SERIES, "_u", F.posexplode(F.sequence("day", "_end")).alias("_after", "day"))
    return days.select(*SERIES, "day", F.when(F.col("_after") == 0, F.col("_u")).otherwise(0.0).alias("units"))


def continued_units(lines: DataFrame) -> DataFrame:
    """Daily units of every series up to the latest day of all, with 0 after a series' last line."""
    daily = daily_units(lines)
    last = daily.agg(F.max("day").alias("_last"))
    ends = daily.groupBy(*SERIES).agg(F.max("day").alias("_end")).crossJoin(F.broadcast(last)).where("_end < _last")
    days = F.explode(F.sequence(F.date_add("_end", 1), "_last")).alias("day")
    return daily.unionByName(ends.select(*SERIES, days, F.lit(0.0).alias("units")))


def sequence_windows(daily: DataFrame, length: int = 10) -> DataFrame:
    """Windows of the ``length`` preceding days' units with that day's units as label."""
    w = Window.partitionBy(*SERIES).orderBy("day").rowsBetween(-length, -1)
    return (
        daily.withColumn("window", F.collect_list("units").over(w))
        .where(F.size("window") == length)
        .select(*SERIES, "day", F.col("window").cast("array<double>"), F.col("units").alias("label"))
    )


def future_dates(lines: DataFrame, horizon_days: int) -> DataFrame:
    """Midnights of the ``horizon_days`` days after the latest line's date."""
    last = lines.agg(F.max("ts").alias("_t"))
    return last.where(F.col("_t").isNotNull()).select(
        F.explode(F.sequence(F.lit(1), F.lit(int(horizon_days)))).alias("step"), "_t"
    ).select(
        F.date_add(F.to_date("_t"), F.col("step")).cast("timestamp_ntz").alias("date"),
        F.col("step").cast("int").alias("step"),
    )


def future_grid(lines: DataFrame, periods: int = 6) -> DataFrame:
    """Every observed series × the future dates (horizon = periods × 30 days)."""
    series = series_lines(lines).select(*SERIES).distinct()
    dates = future_dates(lines, periods * 30)
    # The date table has exactly horizon rows, a bound set by the caller.
    return series.crossJoin(F.broadcast(dates)).select(*SERIES, "date", "step")


def continued_lags(lines: DataFrame) -> DataFrame:
    """One row per series: ``_lags`` of its first few future rows, going on with the quantity of its last line.

    The lags stop changing once they look at future rows only.
    """
    latest = Window.partitionBy(*SERIES).orderBy(*[F.desc(c) for c in LINE_ORDER])
    tail = series_lines(lines).withColumn("_back", F.row_number().over(latest)).where(F.col("_back") <= LAG_REACH)
    tail = tail.select(*SERIES, (1 - F.col("_back")).alias("step"), F.col("quantity").cast("double").alias("quantity"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(LAG_REACH + 1))).alias("step")
    going_on = tail.where("step = 0").select(*SERIES, steps, "quantity")
    window = Window.partitionBy(*SERIES).orderBy("step")
    lags = tail.unionByName(going_on).withColumns(lag_columns(window)).where("step > 0")
    return lags.groupBy(*SERIES).agg(F.array_sort(F.collect_list(F.struct("step", *SEQUENCE_FEATURES))).alias("_lags"))


def on_future_days(series: DataFrame, lines: DataFrame, periods: int = 6) -> DataFrame:
    """Rows of ``continued_lags`` on every future day, with the lags of that day.

    What else ``series`` says of a series is repeated, so it is best joined before.
    """
    dated = series.crossJoin(F.broadcast(future_dates(lines, periods * 30)))
    at = F.element_at("_lags", F.least("step", F.lit(LAG_REACH + 1)))
    return dated.withColumns({c: at[c] for c in SEQUENCE_FEATURES}).drop("_lags")


def future_lags(lines: DataFrame, periods: int = 6) -> DataFrame:
    """The future grid with lag features, each series going on with the quantity of its last line."""
    return on_future_days(continued_lags(lines), lines, periods)
