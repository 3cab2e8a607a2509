"""Structured Streaming loads of sale lines and incremental table merges.

Sale lines are read as a file stream.  Repeated transactions must count once
however late the repeat arrives, so no watermark can bound the set of seen ids;
instead of an ever-growing state store, each micro-batch (``foreachBatch``)
anti-joins its lines against the ids already written in the same id ranges and
appends only new ones.
Every batch writes into its own ``batch=<id>`` folder and is skipped only when a
write there has finished; half-written attempts are never read.  A restart from
the checkpoint therefore neither loses nor repeats rows.  Daily store revenue is kept as per-batch increments and summed on
read, which makes late lines update their own day.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.numbers import money
from tillflow.functions.times import event_time
from tillflow.session import finished_folders
from tillflow.sources.tables import table_path

LOAD_COLUMNS = (
    "transaction_id", "store_id", "product_id", "customer_id", "ts", "quantity", "total_amount",
    "loaded_at", "is_valid",
)

#: Transaction ids in one folder of seen ids. Ids grow over time, so a batch touches few ranges.
ID_RANGE = 10_000_000

#: Files in one micro-batch. Each batch has fixed costs, so their number follows the data and not how finely it is cut.
BATCH_BYTES = 128 * 1024 * 1024


def committed(spark: SparkSession, folder: str) -> bool:
    """True when some attempt at writing this batch finished."""
    return bool(finished_folders(spark, f"{folder}/attempt=*"))


def new_attempt(folder: str) -> str:
    """Where a batch is written; a batch that a stop interrupted starts over in another folder."""
    return f"{folder}/attempt={uuid.uuid4().hex}"


def read_finished(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all finished batches."""
    folders = finished_folders(spark, f"{path}/batch=*/attempt=*")
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).drop("batch", "attempt")


def with_id_range(rows: DataFrame) -> DataFrame:
    """Adds the range of transaction ids a row belongs to; tables of seen ids have a folder for each range."""
    return rows.withColumn("id_range", F.floor(F.col("transaction_id") / ID_RANGE).cast("long"))


def unseen(spark: SparkSession, rows: DataFrame, path: str, schema: str) -> DataFrame:
    """The rows whose transaction no earlier batch wrote; only the id ranges of these rows are read."""
    touched = [r.id_range for r in with_id_range(rows).select("id_range").distinct().collect()]
    seen = read_finished(spark, path, schema).where(F.col("id_range").isin(touched))
    return rows.join(seen.select("transaction_id"), "transaction_id", "left_anti")


def line_stream(spark: SparkSession, source_dir: str, name: str = "pos_transactions", max_files: int | None = None) -> DataFrame:
    """The source table as a file stream (schema taken from the table once).

    A micro-batch takes files up to ``BATCH_BYTES``, or ``max_files`` of them if given.
    """
    path = table_path(source_dir, name)
    schema = spark.read.parquet(path).schema
    # A glob lets the file source accept a table stored as one file as well as a folder.
    pattern = f"{source_dir.rstrip('/')}/{name}[.]parquet"
    size = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*size).parquet(pattern)


def canonical_load_rows(batch: DataFrame) -> DataFrame:
    """Earliest-loaded row per transaction_id, with the parsed time and a validity flag."""
    t = event_time("ts")
    w = Window.partitionBy("transaction_id").orderBy("loaded_at")
    return (
        batch.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select(
            "transaction_id", "store_id", "product_id", "customer_id",
            t.alias("ts"), "quantity", money("total_amount").alias("total_amount"), "loaded_at",
            t.isNotNull().alias("is_valid"),
        )
    )


LOAD_SCHEMA = (
    "transaction_id bigint, store_id bigint, product_id bigint, customer_id bigint, ts timestamp_ntz, "
    "quantity decimal(12,3), total_amount decimal(18,4), loaded_at timestamp_ntz, is_valid boolean, id_range bigint"
)


def append_new_transactions(spark: SparkSession, batch: DataFrame, batch_id: int, target: str) -> None:
    out = f"{target}/batch={batch_id}"
    if committed(spark, out):
        return
    new = unseen(spark, canonical_load_rows(batch), target, LOAD_SCHEMA)
    with_id_range(new).write.partitionBy("id_range").parquet(new_attempt(out))


def incremental_transaction_load(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Runs the stream until the source is consumed; returns the canonical table."""
    query = (
        line_stream(spark, source_dir, max_files=max_files)
        .writeStream.foreachBatch(lambda df, bid: append_new_transactions(spark, df, bid, target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_finished(spark, target, LOAD_SCHEMA).select(*LOAD_COLUMNS)


STATE_SCHEMA = (
    "kind string, transaction_id bigint, store_id bigint, day date, revenue decimal(28,4), lines bigint, id_range bigint"
)


def update_daily_revenue(spark: SparkSession, batch: DataFrame, batch_id: int, state: str) -> None:
    """One atomic write per batch: the ids it saw first and its daily increments."""
    out = f"{state}/batch={batch_id}"
    if committed(spark, out):
        return
    valid = batch.withColumn("_t", event_time("ts")).where(F.col("_t").isNotNull())
    once = valid.groupBy("transaction_id").agg(
        F.min_by(F.struct("store_id", "_t", "total_amount"), "loaded_at").alias("r")
    )
    fresh = once.select("transaction_id", "r.*")
    new = unseen(spark, fresh, state, STATE_SCHEMA)
    ids = new.select(
        F.lit("seen").alias("kind"), "transaction_id", F.lit(None).cast("bigint").alias("store_id"),
        F.lit(None).cast("date").alias("day"), F.lit(None).cast("decimal(28,4)").alias("revenue"),
        F.lit(None).cast("bigint").alias("lines"),
    )
    increments = (
        new.where(F.col("store_id").isNotNull())
        .groupBy("store_id", F.to_date("_t").alias("day"))
        .agg(
            F.coalesce(F.sum(money("total_amount")), F.lit(0)).cast("decimal(28,4)").alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
        )
        .select(F.lit("inc").alias("kind"), F.lit(None).cast("bigint").alias("transaction_id"), "store_id", "day", "revenue", "lines")
    )
    with_id_range(ids.unionByName(increments)).write.partitionBy("id_range").parquet(new_attempt(out))


def daily_store_revenue(spark: SparkSession, state: str) -> DataFrame:
    inc = read_finished(spark, state, STATE_SCHEMA).where("id_range is null and kind = 'inc'")
    return inc.groupBy("store_id", "day").agg(
        F.sum("revenue").cast("double").alias("revenue"), F.sum("lines").cast("long").alias("lines")
    )


def streaming_daily_store_revenue(
    spark: SparkSession, source_dir: str, state: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    query = (
        line_stream(spark, source_dir, max_files=max_files)
        .writeStream.foreachBatch(lambda df, bid: update_daily_revenue(spark, df, bid, state))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return daily_store_revenue(spark, state)


# ---------------------------------------------------------------- stock
STOCK_COLUMNS = ("product_id", "store_id", "stock_id", "stock_quantity", "min_threshold", "updated_at")


def latest_stock(rows: DataFrame) -> DataFrame:
    """Latest count per (product, store): greatest updated_at, then greatest stock_id."""
    keyed = rows.where(
        F.col("product_id").isNotNull() & F.col("store_id").isNotNull() & F.col("updated_at").isNotNull()
    )
    best = F.max_by(
        F.struct("stock_id", "stock_quantity", "min_threshold", "updated_at"),
        F.struct("updated_at", "stock_id"),
    )
    return keyed.groupBy("product_id", "store_id").agg(best.alias("r")).select(
        "product_id", "store_id", "r.stock_id", "r.stock_quantity", "r.min_threshold", "r.updated_at"
    )


def merge_stock(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Current table after merging a batch of the stock log.

    The merge is the latest-row rule over current ∪ batch, which is
    associative, commutative and idempotent: any batch order, and any batch
    applied twice, gives the same table.
    """
    b = batch.select(*STOCK_COLUMNS)
    rows = b if current is None else current.select(*STOCK_COLUMNS).unionByName(b)
    return latest_stock(rows)


def upsert_stock(spark: SparkSession, batch: DataFrame, table_dir: str, version: str) -> DataFrame:
    """Merges ``batch`` into the latest version under ``table_dir`` and writes ``version``."""
    from tillflow.sources.ingest import versions

    v = versions(spark, table_dir)
    current = spark.read.parquet(f"{table_dir}/version={v[-1]}") if v else None
    merged = merge_stock(current, batch)
    path = f"{table_dir}/version={version}"
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- jobs
def incremental_transaction_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillflow.session import new_run_dir

    run = new_run_dir(spark, "transactions_stream")
    return incremental_transaction_load(spark, source_dir, f"{run}/transactions", f"{run}/_checkpoint")


def streaming_daily_store_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillflow.session import new_run_dir

    run = new_run_dir(spark, "daily_store_revenue")
    return streaming_daily_store_revenue(spark, source_dir, f"{run}/state", f"{run}/_checkpoint")


def stock_current_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillflow.session import new_run_dir
    from tillflow.sources.tables import read_table

    run = new_run_dir(spark, "stock_current")
    log = read_table(spark, source_dir, "stock_levels")
    return upsert_stock(spark, log, f"{run}/stock_current", "0001")
