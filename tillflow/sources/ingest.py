"""Canonical ingest, catalog and source inspection.

Each source table maps onto its canonical table with every column kept under
its own name and cast to the canonical type.  Canonical tables are versioned
folders (``<table>/version=<stamp>``): a forced reload writes a new version
next to the old one instead of deleting anything, and readers take the latest
version.  JDBC sources read in parallel on a numeric partition column.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.session import finished_folders, new_run_dir
from tillflow.sources.tables import (
    CANONICAL_NAMES,
    EXPECTED_COLUMNS,
    ID_COLUMNS,
    MONEY_COLUMNS,
    QUANTITY_COLUMNS,
    SOURCE_TABLES,
    TIME_COLUMNS,
    read_table,
)


def canonical_type(column: str, current: str) -> str | None:
    if column in ID_COLUMNS:
        return "bigint"
    if column in MONEY_COLUMNS:
        return "decimal(18,4)"
    if column in QUANTITY_COLUMNS:
        return "decimal(12,3)"
    if column in TIME_COLUMNS:
        return "timestamp_ntz"
    return None


def to_canonical(df: DataFrame) -> DataFrame:
    """Every column under its own name, cast to its canonical type (ts stays text)."""
    cols = []
    for f in df.schema.fields:
        t = canonical_type(f.name, f.dataType.simpleString())
        cols.append(F.col(f.name).try_cast(t).alias(f.name) if t else F.col(f.name))
    return df.select(*cols)


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """A JDBC table read in ``partitions`` parallel ranges of ``partition_column``."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower, upperBound=upper,
        numPartitions=partitions, properties=props,
    )


def versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Completely written versions of a canonical table, oldest first."""
    return [folder.rsplit("/version=", 1)[1] for folder in finished_folders(spark, f"{table_dir}/version=*")]


def write_version(df: DataFrame, table_dir: str) -> None:
    """Adds a version next to the earlier ones."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]
    df.write.mode("errorifexists").parquet(f"{table_dir}/version={stamp}")


def read_canonical(spark: SparkSession, target_dir: str, table: str) -> DataFrame:
    table_dir = f"{target_dir.rstrip('/')}/{table}"
    v = versions(spark, table_dir)
    if not v:
        raise FileNotFoundError(f"no committed version of {table} under {target_dir}")
    return spark.read.parquet(f"{table_dir}/version={v[-1]}")


def bulk_ingest(spark: SparkSession, source_dir: str, target_dir: str, force: bool = False) -> DataFrame:
    """Writes one canonical table per source; returns (table_name, status, rows, columns)."""
    report = []
    for source, canonical in CANONICAL_NAMES.items():
        table_dir = f"{target_dir.rstrip('/')}/{canonical}"
        try:
            if versions(spark, table_dir) and not force:
                report.append((canonical, "skipped", 0, 0))
                continue
            df = to_canonical(read_table(spark, source_dir, source))
            rows = df.count()
            if rows == 0:
                report.append((canonical, "failed", 0, 0))
                continue
            write_version(df, table_dir)
            report.append((canonical, "loaded", rows, len(df.columns)))
        except Exception:  # one failing table is reported and the others still load
            report.append((canonical, "failed", 0, 0))
    return spark.createDataFrame(report, "table_name string, status string, rows bigint, columns int")


def catalog_columns(spark: SparkSession, source_dir: str, tables=SOURCE_TABLES) -> DataFrame:
    rows = []
    for t in tables:
        for i, f in enumerate(read_table(spark, source_dir, t).schema.fields, start=1):
            rows.append((t, i, f.name, f.dataType.simpleString().lower()))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def mapping_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected canonical columns supplied by same-name source columns."""
    rows = []
    for source, canonical in CANONICAL_NAMES.items():
        have = set(read_table(spark, source_dir, source).columns)
        expected = EXPECTED_COLUMNS[canonical]
        missing = [c for c in expected if c not in have]
        mapped = len(expected) - len(missing)
        rows.append((canonical, len(expected), mapped, mapped / len(expected) * 100.0, missing))
    return spark.createDataFrame(
        rows, "table_name string, expected int, mapped int, coverage_pct double, unmapped array<string>"
    )


def table_row_counts(spark: SparkSession, source_dir: str, tables=SOURCE_TABLES) -> DataFrame:
    out = None
    for t in tables:
        c = read_table(spark, source_dir, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        out = c if out is None else out.unionByName(c)
    return out


def table_preview(spark: SparkSession, source_dir: str, table: str = "pos_transactions", n: int = 5) -> DataFrame:
    """The first n rows sorted by every column in stored order, nulls first."""
    df = read_table(spark, source_dir, table)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(int(n))


# ---------------------------------------------------------------- jobs
def source_bulk_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bulk_ingest(spark, source_dir, new_run_dir(spark, "canonical"), force=False)


def catalog_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog_columns(spark, source_dir)


def mapping_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return mapping_coverage(spark, source_dir)


def table_row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_row_counts(spark, source_dir)


def table_preview_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_preview(spark, source_dir, "pos_transactions", 5)
