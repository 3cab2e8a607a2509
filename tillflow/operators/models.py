"""Global regression models over a split table, and their scoring.

Every model is fitted on train plus validation rows and predicts test rows.
Ridge, forest and boosting are MLlib estimators, trained across the cluster;
the baseline is one aggregate.  Trees pass over their rows hundreds of times, so
lines with the same features are counted first where that leaves far fewer rows.  Predictions are clamped at zero.  Metrics are
one grouped aggregate over (model_name, actual, predicted) rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import weekday_no
from tillflow.session import cut_lineage

CALENDAR_FEATURES = ("hour", "weekday", "is_weekend")
COUNTED_ROWS = 16_384  # rows that counted lines are kept in, enough for random draws
LEAST_SHARES = 8  # rows for lines with the same features where there are many kinds of them


def with_calendar_inputs(df: DataFrame, ts: str = "ts") -> DataFrame:
    dow = weekday_no(ts)
    return df.withColumns(
        {
            "hour": F.hour(ts).cast("double"),
            "weekday": dow.cast("double"),
            "is_weekend": (dow >= 5).cast("double"),
        }
    )


def _prediction_rows(scored: DataFrame, label: str, pred: Column) -> DataFrame:
    """Predictions not below zero; null and minus infinity stay, so that later checks see them."""
    return scored.select(
        "position",
        "transaction_id",
        F.col(label).cast("double").alias("actual"),
        F.when((pred < 0) & (pred > float("-inf")), 0.0).otherwise(pred).alias("predicted"),
    )


def baseline_predictions(split: DataFrame, label: str = "y") -> DataFrame:
    mean = split.where(F.col("part") != "test").agg(F.avg(label).alias("_m"))
    test = split.where(F.col("part") == "test")
    return _prediction_rows(test.crossJoin(F.broadcast(mean)), label, F.col("_m"))


def assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")


def assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return assembler(features).transform(df)


def ridge_regparam(fit: DataFrame, label: str, alpha: float) -> float:
    """MLlib's regParam for Σ(y − ŷ)² + alpha·|w|² with the normal-equation solver.

    The solver scales the label by its population deviation and the loss by
    1/(2n), so the equivalent regParam is alpha · σ_pop(y) / n.
    """
    row = fit.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(label).alias("s")).first()
    if not row["n"] or not row["s"]:
        return 0.0
    return float(alpha) * float(row["s"]) / float(row["n"])


def ridge_model(fit: DataFrame, features: Sequence[str], label: str = "y", alpha: float = 1.0):
    data = assemble(fit, features)
    lr = LinearRegression(
        featuresCol="features",
        labelCol=label,
        solver="normal",
        standardization=False,
        fitIntercept=True,
        elasticNetParam=0.0,
        regParam=ridge_regparam(fit, label, alpha),
    )
    return lr.fit(data)


def tree_rows(fit: DataFrame, features: Sequence[str], label: str, size: int = COUNTED_ROWS) -> tuple[DataFrame, int | None]:
    """The rows that trees learn from, with a ``_weight``, and the number of lines if they were counted.

    Of lines with the same features, splits by squared error depend only on their
    number and mean label.  Where most lines have such company, they become a few
    weighted rows; dealing them out by hash lets every tree still draw its own lines.
    """
    inputs = [F.col(f).cast("double").alias(f) for f in features]
    lines, kinds = fit.agg(F.count(F.lit(1)), F.approx_count_distinct(F.xxhash64(*inputs))).first()
    shares = max(LEAST_SHARES, size // max(kinds, 1))
    if kinds * shares * 4 > lines:
        return fit.withColumn("_weight", F.lit(1.0)), None
    dealt = fit.select(*inputs, F.col(label).cast("double").alias(label), F.pmod(F.xxhash64(*fit.columns), F.lit(shares)).alias("_share"))
    counted = dealt.groupBy(*features, "_share").agg(F.avg(label).alias(label), F.count(label).cast("double").alias("_weight"))
    return cut_lineage(counted.drop("_share")), lines


def forest_model(
    fit: DataFrame,
    features: Sequence[str],
    label: str = "y",
    trees: int = 100,
    depth: int = 6,
    min_leaf: int = 5,
    subset: str = "sqrt",
    seed: int = 7,
):
    rows, lines = tree_rows(fit, features, label)
    # A leaf holds at least ``min_leaf`` lines: counted lines are measured by their weight.
    least = {"minInstancesPerNode": min_leaf} if lines is None else {"minWeightFractionPerNode": min(min_leaf / lines, 0.49)}
    rf = RandomForestRegressor(
        featuresCol="features",
        labelCol=label,
        weightCol="_weight",
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy=subset,
        seed=seed,
        **least,
    )
    return rf.fit(assemble(rows, features))


def gbt_model(
    fit: DataFrame,
    features: Sequence[str],
    label: str = "y",
    iters: int = 100,
    rate: float = 0.1,
    depth: int = 6,
    subsample: float = 1.0,
    feature_subset: str = "all",
    seed: int = 7,
):
    rows, _ = tree_rows(fit, features, label)
    gbt = GBTRegressor(
        featuresCol="features",
        labelCol=label,
        weightCol="_weight",
        maxIter=iters,
        stepSize=rate,
        maxDepth=depth,
        subsamplingRate=subsample,
        featureSubsetStrategy=feature_subset,
        lossType="squared",
        seed=seed,
    )
    return gbt.fit(assemble(rows, features))


def model_predictions(model, split: DataFrame, features: Sequence[str], label: str = "y") -> DataFrame:
    test = assemble(split.where(F.col("part") == "test"), features)
    return _prediction_rows(model.transform(test), label, F.col("prediction"))


def fit_and_predict(kind: str, split: DataFrame, features: Sequence[str], label: str = "y", **params) -> DataFrame:
    """Fits ``kind`` (baseline, ridge, random_forest, gbt, stochastic_gbt) and predicts test rows."""
    fit = split.where(F.col("part") != "test")
    if kind == "baseline":
        return baseline_predictions(split, label)
    if kind == "ridge":
        model = ridge_model(fit, features, label, **params)
    elif kind == "random_forest":
        model = forest_model(fit, features, label, **params)
    elif kind == "gbt":
        model = gbt_model(fit, features, label, **params)
    elif kind == "stochastic_gbt":
        params = {"subsample": 0.8, "feature_subset": "0.8", **params}
        model = gbt_model(fit, features, label, **params)
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    return model_predictions(model, split, features, label)


def ensemble_predictions(members: dict[str, DataFrame]) -> DataFrame:
    """Unweighted mean of members; a member with any null or non-finite output is dropped."""
    union = None
    for name, preds in members.items():
        part = preds.select("position", "transaction_id", "actual", F.lit(name).alias("member"), "predicted")
        union = part if union is None else union.unionByName(part)
    bad = (
        union.where(
            F.col("predicted").isNull() | F.isnan("predicted") | (F.abs(F.col("predicted")) == float("inf"))
        )
        .select("member")
        .distinct()
    )
    # Rows of bad members stay, without a say, so that no row is lost and one grouping is enough.
    dropped = F.broadcast(bad.select("member", F.lit(True).alias("_bad")))
    heard = union.join(dropped, "member", "left").withColumn("_p", F.when(F.col("_bad").isNull(), F.col("predicted")))
    return heard.groupBy("position", "transaction_id", "actual").agg(F.avg("_p").alias("_p")).select(
        "position",
        "transaction_id",
        "actual",
        F.greatest(F.coalesce(F.col("_p"), F.lit(1.0)), F.lit(0.0)).alias("predicted"),
    )


def regression_metrics(preds: DataFrame) -> DataFrame:
    """Per model_name over finite (actual, predicted) pairs: mse, rmse, mae, r2, mape."""
    a, p = F.col("actual"), F.col("predicted")

    def finite(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))

    ok = preds.where(finite(a) & finite(p))
    err = a - p
    per = ok.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(err * err).alias("_mse"),
        F.avg(F.abs(err)).alias("_mae"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(a).alias("_var"),
        F.avg(F.abs(err) / F.greatest(a, F.lit(1e-8))).alias("_mape"),
    )
    names = preds.select("model_name").distinct()
    m = names.join(per, "model_name", "left")
    inf = F.lit(float("inf"))
    sst = F.col("_var") * F.col("pairs")
    r2 = (
        F.when(F.col("pairs").isNull(), F.lit(float("-inf")))
        .when(sst == 0, F.when(F.col("_sse") == 0, 1.0).otherwise(0.0))
        .otherwise(1 - F.col("_sse") / sst)
    )
    return m.select(
        "model_name",
        F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
        F.coalesce("_mse", inf).alias("mse"),
        F.coalesce(F.sqrt("_mse"), inf).alias("rmse"),
        F.coalesce("_mae", inf).alias("mae"),
        r2.alias("r2"),
        F.coalesce(F.col("_mape") * 100.0, inf).alias("mape"),
    )


def confidence_label(r2: Column) -> Column:
    ok = r2.isNotNull() & ~F.isnan(r2)
    return F.when(ok & (r2 > 0.5), "high").when(ok & (r2 > 0.2), "medium").otherwise("low")


def cleaned_prediction(raw: str, train_mean: Column, train_max: Column) -> Column:
    """NaN or null → training mean, +∞ → training max, −∞ → 0, then at least 0."""
    x = F.col(raw)
    fixed = (
        F.when(x.isNull() | F.isnan(x), train_mean)
        .when(x == float("inf"), train_max)
        .when(x == float("-inf"), F.lit(0.0))
        .otherwise(x)
    )
    return F.greatest(fixed, F.lit(0.0))
