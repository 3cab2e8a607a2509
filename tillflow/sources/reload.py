"""Canonical tables that are brought up to date by rewriting only what changed.

A table is stored in blocks of consecutive keys, each in a folder of its own.  A
list of the blocks holds a checksum for each.  A reload computes the source's
checksums in one pass, rewrites the blocks that differ and then writes a new
list, so readers see the old state or the new one and a stopped reload leaves no
trace.  Unchanged blocks stay where they are, and so do the older ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.sources.ingest import versions, write_version

#: Rows that a block is meant to have, and the fewest and most blocks of a table.
BLOCK_ROWS = 1_000_000
BLOCKS = (40, 10_000)
REPORT = "table_name string, source_rows bigint, added_rows bigint, removed_rows bigint, rewritten_rows bigint"


def with_block(df: DataFrame, least: int, width: int) -> DataFrame:
    """Adds the number of the key range that the first column falls into; rows without a key share one."""
    key = F.col(f"`{df.columns[0]}`")
    return df.withColumn("_block", F.coalesce(F.floor((key - F.lit(least)) / F.lit(width)), F.lit(-(2**62))).cast("bigint"))


def block_width(df: DataFrame) -> tuple[int, int]:
    """The least key, and how many keys a block spans."""
    key = F.col(f"`{df.columns[0]}`")
    r = df.agg(F.min(key).alias("a"), F.max(key).alias("b"), F.count("*").alias("n")).first()
    blocks = min(max(BLOCKS[0], r.n // BLOCK_ROWS), BLOCKS[1])
    return (r.a or 0), max(1, -(-((r.b or 0) - (r.a or 0) + 1) // blocks))


def checksums(blocks: DataFrame) -> DataFrame:
    """Rows and the sum of two row hashes for every block, whatever the order of rows."""
    data = [F.col(f"`{c}`") for c in blocks.columns if c != "_block"]
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *(x for c in data for x in (c, c.isNull()))).cast("decimal(20,0)"))
    return blocks.groupBy("_block").agg(F.count("*").alias("rows"), total(1).alias("sum_1"), total(2).alias("sum_2"))


def block_list(spark: SparkSession, folder: str) -> DataFrame | None:
    """The latest list: _block, rows, sum_1, sum_2, path, least, width."""
    found = versions(spark, f"{folder}/blocks")
    return spark.read.parquet(f"{folder}/blocks/version={found[-1]}") if found else None


def read_blocks(spark: SparkSession, folder: str, only: DataFrame | None = None) -> DataFrame:
    """The table as last loaded, or only the blocks listed in ``only``."""
    listed = block_list(spark, folder)
    if listed is None:
        raise FileNotFoundError(f"no loaded table under {folder}")
    kept = listed if only is None else listed.join(only.select("_block"), "_block", "left_semi")
    paths = [r.path for r in kept.select("path").collect()]
    schema = spark.read.parquet(f"{folder}/shape").schema
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def reload_changes(df: DataFrame, folder: str) -> tuple[int, int, int, int]:
    """Makes the table under ``folder`` equal to ``df``, rewriting only blocks that differ.

    Returns the rows of ``df``, the rows added and removed since the last load, each
    copy counting, and the rows written.  Nothing is written if nothing changed.
    """
    spark = df.sparkSession
    listed = block_list(spark, folder)
    if listed is None:
        least, width = block_width(df)
        df.limit(0).write.mode("ignore").parquet(f"{folder}/shape")
        listed = checksums(with_block(df.limit(0), least, width)).withColumns({"path": F.lit(""), "least": F.lit(least).cast("bigint"), "width": F.lit(width).cast("bigint")})
    else:
        least, width = listed.select("least", "width").first()
    blocks = with_block(df, least, width)
    now = checksums(blocks).persist()
    source_rows = now.agg(F.sum("rows")).first()[0] or 0
    marks = ["_block", "rows", "sum_1", "sum_2"]
    same = now.join(listed.select(*marks), marks, "left_semi").select("_block")
    changed, gone = now.join(same, "_block", "left_anti"), listed.join(same, "_block", "left_anti")
    rewritten = changed.agg(F.sum("rows")).first()[0] or 0
    if not rewritten and gone.isEmpty():
        now.unpersist()
        return source_rows, 0, 0, 0
    fresh = blocks.join(F.broadcast(changed.select("_block")), "_block", "left_semi")
    before = read_blocks(spark, folder, gone) if versions(spark, f"{folder}/blocks") else df.limit(0)
    added, removed = row_changes(before, fresh.drop("_block"))
    run = f"{folder}/data/{uuid.uuid4().hex}"
    if rewritten:
        fresh.repartition("_block").write.partitionBy("_block").parquet(run)
    written = changed.withColumns({"path": F.concat(F.lit(f"{run}/_block="), F.col("_block")), "least": F.lit(least).cast("bigint"), "width": F.lit(width).cast("bigint")})
    write_version(listed.join(same, "_block", "left_semi").unionByName(written).coalesce(1), f"{folder}/blocks")
    now.unpersist()
    return source_rows, added, removed, rewritten


def row_changes(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """Rows that only ``after`` holds, and rows that only ``before`` holds, each copy counting."""
    signed = after.withColumn("_sign", F.lit(1)).unionByName(before.withColumn("_sign", F.lit(-1)))
    more = signed.groupBy(*(F.col(f"`{c}`") for c in after.columns)).agg(F.sum("_sign").alias("_more"))
    r = more.agg(F.sum(F.greatest("_more", F.lit(0))), F.sum(F.greatest(-F.col("_more"), F.lit(0)))).first()
    return r[0] or 0, r[1] or 0


def reload_tables(spark: SparkSession, tables: dict[str, DataFrame], target_dir: str) -> DataFrame:
    """Reloads every table and reports what changed."""
    rows = [(name, *reload_changes(df, f"{target_dir.rstrip('/')}/{name}")) for name, df in tables.items()]
    return spark.createDataFrame(rows, REPORT)
