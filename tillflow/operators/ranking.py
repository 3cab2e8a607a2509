"""Global row positions and exact quantiles without a single-partition sort.

Spark's ``row_number()`` over an unpartitioned window moves every row into one
task, and the exact ``percentile`` aggregate keeps every distinct value of the
input in one final buffer.  Both break at scale.  Here the input is
range-partitioned on the sort key, sorted within each partition and numbered
there;
the per-partition counts form a table with one row per partition, whose running
sum gives each partition's offset.  The numbered rows are checkpointed to the
shared folder first, so the counts and the positions come from one and the
same materialisation even if executors are lost and tasks rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.session import cut_lineage, shuffle_partitions


def global_positions(
    df: DataFrame, order: Sequence[str | Column], name: str = "position"
) -> DataFrame:
    """``df`` plus a 0-based ``name`` column numbering rows in ``order``.

    Rows that tie on every order column may take either position.
    """
    parts = shuffle_partitions(df.sparkSession)
    pid = F.spark_partition_id()
    numbered = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", pid)
        .withColumn(
            "_local", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
        )
    )
    numbered = cut_lineage(numbered)
    # One row per partition: a bounded table, safe to order in one task and broadcast.
    offsets = (
        numbered.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_pid", "_offset")
    )
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_pid", "_local", "_offset")
    )


def columns_as_rows(df: DataFrame, columns: Sequence[str], kind: str) -> DataFrame:
    """(column_name, value) for every row and column, in one pass over ``df``."""
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast(kind).alias("value")) for c in columns]
    return df.select(F.inline(F.array(*cells)))


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float]
) -> DataFrame:
    """Exact quantiles with linear interpolation, like ``percentile``.

    Returns one row per (column_name, prob) with ``value`` (null when the column
    has no non-null value).  Nulls and NaNs are ignored.  Rows are counted per
    value first, so a value that most rows share is one row from then on.
    Running totals over the distinct values, range-partitioned, then give the
    positions that each value takes.
    """
    spark = df.sparkSession
    values = columns_as_rows(df, columns, "double").where("value is not null and not isnan(value)")
    counts = values.groupBy("column_name", F.col("value").alias("v")).agg(F.count(F.lit(1)).alias("_rows"))
    ranges = counts.repartitionByRange(shuffle_partitions(spark), "column_name", "v")
    ranges = cut_lineage(ranges.withColumn("_pid", F.spark_partition_id()))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("_pid").agg(F.sum("_rows").alias("_sum"))
    offsets = offsets.select("_pid", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_pid").orderBy("column_name", "v")
    pos = ranges.join(F.broadcast(offsets), "_pid").withColumn("_end", F.sum("_rows").over(within) + F.col("_offset"))
    runs = pos.groupBy("column_name").agg(
        F.sum("_rows").alias("_n"), F.min(F.col("_end") - F.col("_rows")).alias("_start")
    )
    grid = spark.createDataFrame(
        [(c, float(p)) for c in columns for p in probs], "column_name string, prob double"
    )
    targets = (
        grid.join(runs, "column_name", "left")
        .withColumn("_h", (F.col("_n") - 1) * F.col("prob"))
        .withColumn("_lo", F.floor("_h").cast("long"))
        .withColumn("_hi", F.ceil("_h").cast("long"))
    )
    # At most two positions per (column, prob): a table bounded by the grid size.
    wanted = targets.select(
        "column_name",
        "prob",
        F.explode(
            F.array(
                F.struct(F.lit("lo").alias("side"), (F.col("_start") + F.col("_lo")).alias("_pos")),
                F.struct(F.lit("hi").alias("side"), (F.col("_start") + F.col("_hi")).alias("_pos")),
            )
        ).alias("w"),
    ).select("column_name", "prob", "w.side", "w._pos")
    holds = "p.column_name = w.column_name and w._pos < p._end and w._pos >= p._end - p._rows"
    found = pos.alias("p").join(F.broadcast(wanted).alias("w"), F.expr(holds))
    picked = found.select("w.column_name", "prob", "side", "v").groupBy("column_name", "prob").agg(
        F.max(F.when(F.col("side") == "lo", F.col("v"))).alias("_vlo"),
        F.max(F.when(F.col("side") == "hi", F.col("v"))).alias("_vhi"),
    )
    return (
        targets.join(picked, ["column_name", "prob"], "left")
        .select(
            "column_name",
            "prob",
            (
                F.col("_vlo")
                + (F.col("_h") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))
            ).alias("value"),
        )
    )


def quantile_row(
    df: DataFrame, column: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """One-row DataFrame with the exact quantiles of ``column`` as ``names``."""
    return quantile_columns(df, [(column, p, n) for p, n in zip(probs, names)])


def quantile_columns(df: DataFrame, spec: Sequence[tuple[str, float, str]]) -> DataFrame:
    """One-row DataFrame of exact quantiles, ``spec`` = (column, prob, output name).

    All columns are read in one pass.
    """
    columns = list(dict.fromkeys(c for c, _, _ in spec))
    probs = sorted({float(p) for _, p, _ in spec})
    q = exact_quantiles(df, columns, probs)
    return q.groupBy().agg(
        *[
            F.max(
                F.when((F.col("column_name") == c) & (F.col("prob") == float(p)), F.col("value"))
            ).alias(n)
            for c, p, n in spec
        ]
    )
