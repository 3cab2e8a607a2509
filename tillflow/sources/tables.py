"""Raw source tables and the canonical retail schema.

The source is a shop's point-of-sale export, one Parquet file per table.  The
canonical tables keep every source column under its own name, with ids as
``bigint``, money as ``decimal(18,4)``, quantities as ``decimal(12,3)`` and times
as ``timestamp_ntz``; the sale line's event time stays text until cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The eleven source tables of a point-of-sale export.
SOURCE_TABLES = (
    "assistant_answers",
    "chart_values",
    "chat_messages",
    "customers",
    "employees",
    "locations",
    "pos_transactions",
    "products",
    "stock_levels",
    "store_grants",
    "stores",
)

# Source table -> canonical retail table.
CANONICAL_NAMES = {
    "pos_transactions": "transactions",
    "customers": "customers",
    "products": "products",
    "stores": "stores",
    "locations": "locations",
    "employees": "employees",
    "stock_levels": "stock",
}

# Canonical columns each retail table is expected to supply, in listed order.
EXPECTED_COLUMNS = {
    "transactions": [
        "transaction_id", "product_id", "store_id", "customer_id", "employee_id", "ts",
        "quantity", "unit_price", "discount", "total_amount", "payment_method",
    ],
    "customers": [
        "customer_id", "customer_name", "gender", "age", "phone", "city",
        "occupation_group", "loyalty_tier", "first_purchase",
    ],
    "products": [
        "product_id", "product_name", "description", "category", "subcategory",
        "base_cost", "price",
    ],
    "stores": [
        "store_id", "store_name", "location_id", "store_type", "operating_time",
        "store_area", "has_wifi", "has_ac", "manager_name",
    ],
    "locations": ["location_id", "address", "store_city", "state", "country"],
    "employees": ["employee_id", "position", "store_id"],
    "stock": [
        "stock_id", "product_id", "store_id", "stock_quantity", "min_threshold", "updated_at",
    ],
}

# Canonical type of a column by its role; columns not listed keep their type.
ID_COLUMNS = {
    "transaction_id", "product_id", "store_id", "customer_id", "employee_id",
    "location_id", "stock_id",
}
MONEY_COLUMNS = {"unit_price", "total_amount", "base_cost", "price"}
QUANTITY_COLUMNS = {"quantity", "stock_quantity", "min_threshold"}
# What a sale or a stock count reports; unknown before it happens.
MEASURES = {"quantity", "unit_price", "discount", "total_amount", "stock_quantity", "min_threshold"}
TIMES = {"ts", "first_purchase", "updated_at", "loaded_at"}


def column_role(name: str) -> str | None:
    """``key``, ``measure``, ``time`` or ``attribute``; None for a column outside the retail schema."""
    if name in ID_COLUMNS:
        return "key"
    if name in MEASURES:
        return "measure"
    if name in TIMES:
        return "time"
    return "attribute" if any(name in columns for columns in EXPECTED_COLUMNS.values()) else None
TIME_COLUMNS = {"loaded_at", "updated_at"}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table as a lazy DataFrame (Parquet scan with pruning)."""
    return spark.read.parquet(table_path(source_dir, name))


class Sources:
    """Lazy accessors for the source tables of one export folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.source_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)
