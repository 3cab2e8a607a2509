"""Lag features for sale lines as they arrive.

Each micro-batch loads its new lines, looks at the last lines of every series as
the previous batch left them, appends finished feature rows and saves the last
lines anew.  Every step writes into the batch's own folder and is skipped once
finished, and reads only what earlier batches wrote, so a stop at any point
neither loses nor changes a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.operators.series import BLOCK_LINES, LAG_REACH, SEQUENCE_FEATURES, SERIES, lag_columns, series_frames, series_lines
from tillflow.session import finished_folders, new_run_dir
from tillflow.streaming.loads import LOAD_SCHEMA, append_new_transactions, committed, line_stream, new_attempt, read_finished

ARRIVAL = ("loaded_at", "transaction_id")
LINES = "transaction_id bigint, store_id bigint, product_id bigint, loaded_at timestamp_ntz, quantity double"
FEATURES = LINES + "".join(f", {name} double" for name in SEQUENCE_FEATURES)


def finished_batch(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """The rows that one batch wrote, none if there is no such batch."""
    folders = finished_folders(spark, f"{path}/batch={batch_id}/attempt=*")
    return spark.read.schema(schema).parquet(folders[0]) if folders else spark.createDataFrame([], schema)


def add_lag_features(spark: SparkSession, batch: DataFrame, batch_id: int, target: str, block: int = BLOCK_LINES) -> None:
    """Features of the batch's new lines, from lines of their series that arrived before them."""
    append_new_transactions(spark, batch, batch_id, f"{target}/transactions")
    loaded = finished_batch(spark, f"{target}/transactions", batch_id, LOAD_SCHEMA).where("is_valid")
    columns = ("transaction_id", *SERIES, "loaded_at", F.col("quantity").cast("double").alias("quantity"))
    new = series_lines(loaded).select(*columns, F.lit(1).alias("_batch"))
    before = finished_batch(spark, f"{target}/latest", batch_id - 1, LINES).withColumn("_batch", F.lit(0))
    lines = before.unionByName(new)
    order = ("_batch", *ARRIVAL)
    features, latest = f"{target}/features/batch={batch_id}", f"{target}/latest/batch={batch_id}"
    if not committed(spark, features):
        rows, window = series_frames(lines, LAG_REACH, block, order)
        found = rows.withColumns(lag_columns(window)).where("_own and _batch = 1")
        found.select("transaction_id", *SERIES, "loaded_at", "quantity", *SEQUENCE_FEATURES).write.parquet(new_attempt(features))
    if not committed(spark, latest):
        back = F.row_number().over(Window.partitionBy(*SERIES).orderBy(*[F.desc(c) for c in order]))
        lines.withColumn("_back", back).where(F.col("_back") <= LAG_REACH).drop("_back", "_batch").write.parquet(new_attempt(latest))


def streaming_lag_features(spark: SparkSession, source_dir: str, target: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Runs the stream until the source is consumed; returns the feature table.

    Lines without a valid time, store or product have no row.
    """
    query = (
        line_stream(spark, source_dir, max_files=max_files)
        .writeStream.foreachBatch(lambda df, batch_id: add_lag_features(spark, df, batch_id, target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_finished(spark, f"{target}/features", FEATURES)


def streaming_lag_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "lag_features_stream")
    return streaming_lag_features(spark, source_dir, run, f"{run}/_checkpoint")
