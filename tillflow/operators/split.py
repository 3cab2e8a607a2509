"""Chronological train / validation / test split in global time order.

Training rows are numbered 0 … n − 1 in (ts, transaction_id, loaded_at) order
with the distributed position helper (range partitioning, no single-partition
sort).  With s = ⌊0.8 n⌋ and v = ⌊0.8 s⌋, positions below v are train, below s
validation, the rest test (about 64 / 16 / 20).  The split keeps every column of
the input, so later steps know each row's part without joining back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.ranking import global_positions

ORDER = ("ts", "transaction_id", "loaded_at")


def training_rows(lines: DataFrame, target: str = "quantity") -> DataFrame:
    return lines.where(F.col(target).isNotNull()).withColumn("y", F.col(target).cast("double"))


def chronological_split(rows: DataFrame, test_size: float = 0.2, val_share: float = 0.2) -> DataFrame:
    numbered = global_positions(rows, list(ORDER), "position")
    n = numbered.agg(F.count(F.lit(1)).alias("_n")).select(
        F.floor(F.col("_n") * (1 - test_size)).alias("_s")
    ).select("_s", F.floor(F.col("_s") * (1 - val_share)).alias("_v"))
    part = (
        F.when(F.col("position") < F.col("_v"), "train")
        .when(F.col("position") < F.col("_s"), "validation")
        .otherwise("test")
    )
    return numbered.crossJoin(F.broadcast(n)).withColumn("part", part).drop("_s", "_v")


def fit_rows(split: DataFrame) -> DataFrame:
    """Train plus validation rows, the rows final models are fitted on."""
    return split.where(F.col("part") != "test")
