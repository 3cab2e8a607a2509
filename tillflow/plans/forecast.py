"""Forecasting jobs: baselines, MLlib models, per-series models, tuning and
future forecasts.

The split table (training rows numbered in time order) is checkpointed once
per job and shared by every model fitted in it.
"""

from __future__ import annotations

import datetime as dt
import itertools
import time
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillflow.operators import models as M
from tillflow.operators import timeseries as TS
from tillflow.operators.clean import valid_lines
from tillflow.operators.series import SERIES, daily_units, future_grid, series_lines, units_of_sale_days
from tillflow.operators.split import chronological_split, training_rows
from tillflow.session import cut_lineage
from tillflow.sources.tables import Sources

RUN_TIME = dt.datetime(2025, 1, 1, 0, 0, 0)


def calendar_split(lines: DataFrame) -> DataFrame:
    """Checkpointed split of the training rows with hour / weekday / weekend inputs."""
    return cut_lineage(M.with_calendar_inputs(chronological_split(training_rows(lines))))


# ---------------------------------------------------------------- simple models
def baseline_forecast(split: DataFrame) -> DataFrame:
    return M.baseline_predictions(split)


def ridge_forecast(split: DataFrame, alpha: float = 1.0) -> DataFrame:
    return M.fit_and_predict("ridge", split, M.CALENDAR_FEATURES, alpha=alpha)


def labelled(preds: DataFrame, name: str) -> DataFrame:
    return preds.withColumn("model_name", F.lit(name))


def simple_metrics(split: DataFrame) -> DataFrame:
    preds = labelled(baseline_forecast(split), "baseline").unionByName(
        labelled(ridge_forecast(split), "ridge")
    )
    return M.regression_metrics(preds)


def forecast_confidence(metrics: DataFrame) -> DataFrame:
    return metrics.select("model_name", "r2", M.confidence_label(F.col("r2")).alias("confidence"))


def future_forecast(
    lines: DataFrame, split: DataFrame, confidence: str | DataFrame, run_time: dt.datetime = RUN_TIME, periods: int = 6
) -> DataFrame:
    """The baseline model scored on the future grid (one prediction per series and day)."""
    grid = future_grid(lines, periods)
    mean = split.where(F.col("part") != "test").agg(F.avg("y").alias("_m"))
    if isinstance(confidence, DataFrame):
        conf = confidence.where(F.col("model_name") == "baseline").select(F.col("confidence").alias("_c"))
    else:
        conf = split.sparkSession.createDataFrame([(confidence,)], "_c string")
    return grid.crossJoin(F.broadcast(mean)).crossJoin(F.broadcast(conf)).select(
        F.date_format("date", "dd/MM/yyyy").alias("date"),
        "store_id",
        "product_id",
        F.greatest(F.coalesce(F.col("_m"), F.lit(0.0)), F.lit(0.0)).alias("predicted_sales"),
        F.lit("baseline").alias("model_used"),
        F.col("_c").alias("confidence"),
        F.lit(run_time).cast("timestamp_ntz").alias("prediction_timestamp"),
    )


def fallback_forecast(lines: DataFrame, best_model: str = "baseline") -> DataFrame:
    return (
        series_lines(lines)
        .groupBy("store_id", "product_id")
        .agg(F.avg(F.col("quantity").cast("double")).alias("_m"))
        .select(
            "store_id",
            "product_id",
            F.greatest(F.coalesce("_m", F.lit(0.0)), F.lit(0.0)).alias("fallback"),
            F.lit(f"{best_model}_fallback").alias("model_used"),
            F.lit("low").alias("confidence"),
        )
    )


def forecast_summary(future: DataFrame) -> DataFrame:
    return future.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("predicted_sales").alias("mean_prediction"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("product_id").alias("products"),
    )


# ---------------------------------------------------------------- sequence scoring
def moving_average_model(length: int) -> Callable[[], Callable[[np.ndarray], np.ndarray]]:
    """A stand-in sequence model: exponentially weighted mean of the window."""

    def make():
        w = np.power(0.7, np.arange(length)[::-1])
        w = w / w.sum()

        def predict(batch: np.ndarray) -> np.ndarray:
            return batch.reshape(-1, length) @ w

        return predict

    return make


def sequence_score(
    daily: DataFrame,
    make_predict_fn: Callable[[], Callable[[np.ndarray], np.ndarray]] | None = None,
    length: int = 10,
    batch_size: int = 4096,
) -> DataFrame:
    """Scores every window in Arrow batches, inverts min-max scaling, aligns to days.

    The model knows units scaled by the range of its training days, the first
    four fifths.  Days with no full window fall back to the series' non-negative mean.
    """
    from pyspark.ml.functions import predict_batch_udf

    make = make_predict_fn or moving_average_model(length)
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    learnt = F.lit(True) if last is None else F.col("day") <= F.lit(first + (last - first) * 4 // 5)
    bounds = daily.where(learnt).agg(F.min("units").alias("_lo"), F.max("units").alias("_hi"))
    span = F.when(F.col("_hi") == F.col("_lo"), F.lit(None)).otherwise(F.col("_hi") - F.col("_lo"))
    series = Window.partitionBy(*SERIES)
    earlier = F.collect_list("units").over(series.orderBy("day").rowsBetween(-length, -1))
    rows = daily.withColumns({"_w": earlier, "_m": F.greatest(F.avg("units").over(series), F.lit(0.0))})
    full = F.size("_w") == length
    scaled = F.transform("_w", lambda v: F.coalesce((v - F.col("_lo")) / span, F.lit(0.0)))
    # The model takes windows of one length only; what it says of the blank ones is not used.
    window = F.when(full, scaled).otherwise(F.array_repeat(F.lit(0.0), length))
    score = predict_batch_udf(make, return_type=DoubleType(), batch_size=batch_size, input_tensor_shapes=[[length]])
    scored = rows.crossJoin(F.broadcast(bounds)).withColumn("_x", window).withColumn("_s", score("_x"))
    units = F.greatest(F.col("_lo") + F.col("_s") * F.coalesce(span, F.lit(0.0)), F.lit(0.0))
    return scored.withColumn("_p", F.when(full, units)).select(
        *SERIES,
        "day",
        F.col("units").alias("actual"),
        F.coalesce("_p", "_m").alias("predicted"),
        F.when(F.col("_p").isNotNull(), "model").otherwise("fallback").alias("source"),
    )


# ---------------------------------------------------------------- tuning
PARAM_SPACES: dict[str, dict[str, Sequence]] = {
    "ridge": {"alpha": (0.01, 0.1, 1.0, 10.0)},
    "random_forest": {"trees": (20, 40), "depth": (4, 6, 8), "min_leaf": (1, 5, 10), "subset": ("sqrt", "all")},
    "gbt": {"iters": (20, 40), "rate": (0.05, 0.1, 0.3), "depth": (3, 5)},
    "stochastic_gbt": {"iters": (20, 40), "rate": (0.05, 0.1, 0.3), "depth": (3, 5)},
}


def _trial_params(space: dict[str, Sequence], trials: int, seed: int) -> list[dict]:
    """Different settings in random order, all of them if there are fewer than ``trials``."""
    settings = [dict(zip(space, values)) for values in itertools.product(*space.values())]
    return [settings[i] for i in np.random.default_rng(seed).permutation(len(settings))[:trials]]


def _defaults(space: dict[str, Sequence]) -> dict:
    return {k: v[len(v) // 2] for k, v in space.items()}


def tune_model(
    kind: str,
    split: DataFrame,
    features: Sequence[str],
    trials: int = 3,
    timeout_s: float = 600.0,
    seed: int = 11,
) -> tuple[dict, DataFrame]:
    """Seeded random search on validation MSE; returns (best params, trials table).

    Models are fitted on train rows and scored on validation rows; a failed or
    non-finite trial scores infinity, and so do trials that the time budget left
    out, which say so in their status.  With no successful trial the middle of
    every range is used.
    """
    spark = split.sparkSession
    space = PARAM_SPACES.get(kind, {})
    tuning = split.where(F.col("part") != "test").withColumn(
        "part", F.when(F.col("part") == "validation", "test").otherwise(F.col("part"))
    )
    rows = []
    best, best_mse = _defaults(space), float("inf")
    start = time.monotonic()
    for i, params in enumerate(_trial_params(space, trials, seed) if space else []):
        if time.monotonic() - start > timeout_s:
            rows.append((i, {k: str(v) for k, v in params.items()}, float("inf"), "not run: time budget spent"))
            continue
        status, mse = "ok", float("inf")
        try:
            preds = M.fit_and_predict(kind, tuning, features, **params)
            mse = preds.agg(F.avg((F.col("actual") - F.col("predicted")) ** 2)).first()[0]
            mse = float(mse) if mse is not None and np.isfinite(mse) else float("inf")
        except Exception as exc:  # a failed trial is recorded and scores infinity
            status = f"failed: {type(exc).__name__}"
        rows.append((i, {k: str(v) for k, v in params.items()}, mse, status))
        if mse < best_mse:
            best, best_mse = params, mse
    table = spark.createDataFrame(
        rows, "trial int, params map<string,string>, validation_mse double, status string"
    )
    return best, table


# ---------------------------------------------------------------- jobs
def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_lines(Sources(spark, source_dir).pos_transactions)


def kept_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """The units of days with sales, kept so that a lost fitting task does not build them again."""
    return cut_lineage(units_of_sale_days(_lines(spark, source_dir)))


def baseline_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return baseline_forecast(calendar_split(_lines(spark, source_dir)))


def ridge_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ridge_forecast(calendar_split(_lines(spark, source_dir)))


def regression_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return simple_metrics(calendar_split(_lines(spark, source_dir)))


def forecast_confidence_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_confidence(simple_metrics(calendar_split(_lines(spark, source_dir))))


def future_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = _lines(spark, source_dir)
    split = calendar_split(lines)
    conf = cut_lineage(forecast_confidence(simple_metrics(split)))
    return future_forecast(lines, split, conf, RUN_TIME)


def fallback_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fallback_forecast(_lines(spark, source_dir), "baseline")


def forecast_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_summary(future_forecast_job(spark, source_dir))


def exp_smoothing_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return TS.exp_smoothing(units_of_sale_days(_lines(spark, source_dir)))


def stationarity_test_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return TS.dickey_fuller(daily_units(_lines(spark, source_dir)))


def arima_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return TS.per_series_forecast(kept_units(spark, source_dir), TS.arima_group(30))


def auto_arima_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return TS.per_series_forecast(kept_units(spark, source_dir), TS.auto_arima_group(30))


def trend_seasonal_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return TS.per_series_forecast(kept_units(spark, source_dir), TS.trend_seasonal_group(30))


def sequence_score_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sequence_score(daily_units(_lines(spark, source_dir)))


def tune_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    split = calendar_split(_lines(spark, source_dir))
    _, trials = tune_model("ridge", split, M.CALENDAR_FEATURES, trials=4)
    return trials
