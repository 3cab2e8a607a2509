"""Checks of the raw source tables, before anyone reports on them.

Every failing row is written with the names of the checks it fails; the returned
table counts them.  All copies of a repeated id are written, so that they can be
compared, while the count leaves out one row per id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import event_time
from tillflow.operators.labels import left_join_nullsafe_skew
from tillflow.session import new_run_dir
from tillflow.sources.tables import Sources

UNIQUE_IDS = {"pos_transactions": "transaction_id", "products": "product_id", "stores": "store_id"}

# Table -> check -> (column, table that must know its values).
REFERENCES = {
    "pos_transactions": {
        "unknown_product": ("product_id", "products"),
        "unknown_store": ("store_id", "stores"),
        "unknown_customer": ("customer_id", "customers"),
        "unknown_employee": ("employee_id", "employees"),
    },
    "stock_levels": {"unknown_product": ("product_id", "products"), "unknown_store": ("store_id", "stores")},
    "employees": {"unknown_store": ("store_id", "stores")},
    "products": {},
    "stores": {"unknown_location": ("location_id", "locations")},
}


def amount_mismatch(tolerance: str = "0.01") -> Column:
    """The total differs from quantity × price after discount; exact decimals, so the tolerance itself passes."""
    discount = F.coalesce(F.col("discount").try_cast("decimal(9,6)"), F.lit(0))
    expected = F.col("quantity") * F.col("unit_price") * (1 - discount)
    return F.abs(F.col("total_amount") - expected) > F.lit(tolerance).cast("decimal(3,2)")


def audit_table(src: Sources, table: str, folder: str) -> DataFrame:
    """Writes the failing rows of one table to ``folder``; returns its checks with their counts."""
    raw = src.table(table)
    rows, checks = raw, {}
    if table in UNIQUE_IDS:
        key = UNIQUE_IDS[table]
        repeated = raw.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
        rows = left_join_nullsafe_skew(rows, repeated, key)
        checks["repeated_id"] = (F.lit(True), F.col("_rows").isNotNull())
    for check, (column, other) in REFERENCES[table].items():
        used = raw.where(F.col(column).isNotNull()).select(column).distinct()
        unknown = used.join(src.table(other), column, "left_anti").withColumn(f"_{check}", F.lit(True))
        rows = left_join_nullsafe_skew(rows, unknown, column)
        checks[check] = (F.col(column).isNotNull(), F.col(f"_{check}").isNotNull())
    if table == "pos_transactions":
        priced = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("total_amount").isNotNull()
        checks["bad_time"] = (F.lit(True), event_time("ts").isNull())
        checks["amount_mismatch"] = (priced, priced & amount_mismatch())
    failed = F.array_compact(F.array(*[F.when(fails, name) for name, (_, fails) in checks.items()]))
    rows.select(*raw.columns, failed.alias("failed_checks")).where("size(failed_checks) > 0").write.parquet(folder)

    found = src.spark.read.parquet(folder).withColumn("check_name", F.explode("failed_checks"))
    # One row of each repeated id is the original.
    originals = F.count_distinct(F.when(F.col("check_name") == "repeated_id", F.col(raw.columns[0])))
    failures = found.groupBy("check_name").agg((F.count(F.lit(1)) - originals).alias("failed_rows"))
    per_check = [F.struct(F.lit(n).alias("check_name"), F.count_if(a).alias("checked_rows")) for n, (a, _) in checks.items()]
    checked = raw.agg(F.array(*per_check).alias("checks")).select(F.inline("checks"))
    return checked.join(failures, "check_name", "left").select(
        F.lit(table).alias("table_name"), "check_name", "checked_rows", F.coalesce("failed_rows", F.lit(0)).alias("failed_rows")
    )


def source_quality_audit(src: Sources, target_dir: str) -> DataFrame:
    """Rows checked and failed per table and check; failing rows go to a folder per table in ``target_dir``."""
    return reduce(DataFrame.unionByName, [audit_table(src, t, f"{target_dir}/{t}") for t in REFERENCES])


def source_quality_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_quality_audit(Sources(spark, source_dir), new_run_dir(spark, "quality_audit"))
