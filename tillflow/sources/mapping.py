"""Onboarding of a shop whose tables and columns have other names.

The caller maps each canonical table to a source table and each canonical column
to a source column.  Columns take their canonical names and types; nothing is
filtered, deduplicated or trimmed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, FractionalType, StringType, TimestampNTZType, TimestampType

from tillflow.session import new_run_dir
from tillflow.sources.ingest import canonical_type, read_canonical, write_version
from tillflow.sources.tables import read_table

# Canonical table -> (source table, canonical column -> source column).
TableMapping = Mapping[str, tuple[str, Mapping[str, str]]]

# Types of the canonical columns that are neither ids, money, quantities nor load times; the others are text.
PLAIN_TYPES = {
    "discount": "double", "store_area": "double", "age": "int", "has_wifi": "int", "has_ac": "int", "first_purchase": "date",
}

# A wholesaler's order database as a retail source: suppliers are its stores, order lines its sales.
WHOLESALE_MAPPING: TableMapping = {
    "transactions": ("lineitem", {
        "transaction_id": "l_orderkey", "product_id": "l_partkey", "store_id": "l_suppkey", "quantity": "l_quantity",
        "discount": "l_discount", "total_amount": "l_extendedprice", "ts": "l_shipdate", "payment_method": "l_paymethod",
    }),
    "customers": ("customer", {"customer_id": "c_custkey", "customer_name": "c_name"}),
    "products": ("part", {
        "product_id": "p_partkey", "product_name": "p_name", "category": "p_type", "price": "p_retailprice",
    }),
    "stores": ("supplier", {"store_id": "s_suppkey", "store_name": "s_name"}),
}

REPORT_SCHEMA = "table_name string, status string, rows bigint, missing_columns array<string>, error string"


def as_canonical(source: str, kind: DataType, name: str) -> Column:
    """A source column in the canonical type of ``name``; numbers round half up, what does not fit is null."""
    value = F.col(f"`{source}`")
    target = canonical_type(name, kind.simpleString()) or PLAIN_TYPES.get(name, "string")
    if target == "string" and isinstance(kind, (DateType, TimestampType, TimestampNTZType)):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss")
    if target in ("bigint", "int"):
        if isinstance(kind, StringType):
            value = value.try_cast("decimal(38,18)")
        if isinstance(kind, (FractionalType, StringType)):
            value = F.round(value)
    return value.try_cast(target)


def map_columns(df: DataFrame, columns: Mapping[str, str]) -> tuple[DataFrame, list[str]]:
    """The mapped columns that ``df`` has, and the canonical names of those it lacks."""
    kinds = {f.name: f.dataType for f in df.schema.fields}
    missing = [name for name, source in columns.items() if source not in kinds]
    found = [as_canonical(source, kinds[source], name).alias(name) for name, source in columns.items() if source in kinds]
    if not found:
        raise ValueError("none of the mapped columns exists in the source table")
    return df.select(*found), missing


def mapped_source_load(spark: SparkSession, source_dir: str, target_dir: str, mapping: TableMapping) -> DataFrame:
    """Writes every mapped table; returns one report row each.  A table that fails does not stop the others."""
    report = []
    for table, (source, columns) in mapping.items():
        try:
            mapped, missing = map_columns(read_table(spark, source_dir, source), columns)
            write_version(mapped, f"{target_dir}/{table}")
            report.append((table, "loaded", read_canonical(spark, target_dir, table).count(), missing, None))
        except Exception as problem:
            report.append((table, "failed", 0, list(columns), str(problem)))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def mapped_source_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads a wholesaler's tables and returns its sales; the load report is written beside them."""
    target = new_run_dir(spark, "mapped_load")
    mapped_source_load(spark, source_dir, target, WHOLESALE_MAPPING).write.parquet(f"{target}/load_report")
    return read_canonical(spark, target, "transactions")
