"""Valid sale lines: raw point-of-sale rows with a readable event time.

A valid line keeps every id, the discount, payment method and load time as
given, the parsed event time as ``ts``, and money widened to ``decimal(18,4)``.
Lines whose time cannot be read are not dropped silently: jobs that clean the
source write them unchanged to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.numbers import money
from tillflow.functions.times import event_time

LINE_COLUMNS = (
    "transaction_id",
    "product_id",
    "store_id",
    "customer_id",
    "employee_id",
    "ts",
    "quantity",
    "unit_price",
    "discount",
    "total_amount",
    "payment_method",
    "loaded_at",
)


def valid_lines(raw: DataFrame) -> DataFrame:
    """Canonical transactions for the raw lines whose ``ts`` is a real time."""
    parsed = raw.withColumn("_t", event_time("ts"))
    return parsed.where(F.col("_t").isNotNull()).select(
        "transaction_id",
        "product_id",
        "store_id",
        "customer_id",
        "employee_id",
        F.col("_t").alias("ts"),
        "quantity",
        money("unit_price").alias("unit_price"),
        "discount",
        money("total_amount").alias("total_amount"),
        "payment_method",
        "loaded_at",
    )


def invalid_lines(raw: DataFrame) -> DataFrame:
    """The raw lines whose time cannot be read, all columns unchanged."""
    return raw.where(event_time("ts").isNull())
