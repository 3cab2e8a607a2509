"""How much a fitted model relies on each feature, whatever kind of model it is."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.ranking import global_positions
from tillflow.session import cut_lineage


def permutation_importance(
    predict: Callable[[DataFrame], DataFrame], test: DataFrame, features: Sequence[str], seed: int = 7
) -> DataFrame:
    """Growth of the test RMSE when one feature's values are shuffled among all test rows.

    ``predict`` takes rows shaped like ``test``, with a unique ``position``, and returns
    (position, actual, predicted).  It is called once, on one copy of the rows for each feature
    and one left as it is.  Rows without an actual value don't count; without any, importances are null.
    """
    placed = global_positions(test, ["position"], "_place")
    rows = placed.count()
    values = F.array(*[F.struct(F.lit(i).alias("_copy"), F.col(f).cast("double").alias("_value")) for i, f in enumerate(features, 1)])
    drawn = global_positions(placed.select("_place", F.inline(values)), ["_copy", F.xxhash64("_place", "_copy", F.lit(seed))], "_drawn")
    drawn = drawn.select("_copy", (F.col("_drawn") % max(rows, 1)).alias("_place"), "_value")
    copies = placed.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(len(features)))))
    shuffled = copies.join(drawn, ["_place", "_copy"], "left").withColumns(
        {f: F.when(F.col("_copy") == i, F.col("_value")).otherwise(F.col(f)) for i, f in enumerate(features, 1)}
    )
    number = len(features) + 1
    numbered = shuffled.withColumn("position", F.col("_place") * number + F.col("_copy")).drop("_place", "_copy", "_value")
    # A model of several members reads the copies once for each.
    scored = predict(cut_lineage(numbered))
    error = F.sqrt(F.avg((F.col("actual") - F.col("predicted")) ** 2))
    errors = scored.groupBy((F.col("position") % number).alias("_copy")).agg(error.alias("_rmse"))
    names = test.sparkSession.createDataFrame(list(enumerate(features, 1)), "_copy bigint, feature string")
    before = errors.where("_copy = 0").select(F.col("_rmse").alias("_before"))
    found = names.join(errors, "_copy", "left").join(F.broadcast(before), how="left")
    order = Window.orderBy(F.desc_nulls_last("importance"), "feature")  # one row per feature
    return found.select("feature", (F.col("_rmse") - F.col("_before")).alias("importance")).withColumn("importance_rank", F.row_number().over(order))
