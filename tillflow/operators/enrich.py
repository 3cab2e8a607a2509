"""The enriched sales table: valid lines with their dimension attributes.

Stores are joined to locations first (dimension with dimension), so the fact
table meets each dimension once.  Join strategy is left to Spark: with adaptive
execution a dimension whose shuffle output is small becomes a broadcast join,
and a larger one stays a sort-merge join with skewed partitions split.  Lines
without a customer (about a fifth) bypass the customer join so that they do not
pile up in one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.labels import left_join_nullsafe_skew

ENRICHED_COLUMNS = (
    "transaction_id", "ts", "store_id", "product_id", "customer_id", "quantity", "total_amount",
    "customer_name", "gender", "age", "city", "loyalty_tier", "first_purchase",
    "product_name", "category", "subcategory", "price", "base_cost",
    "store_name", "store_type", "location_id", "store_area", "has_wifi", "has_ac",
    "store_city", "state", "country",
)


def _keyed(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    present = [c for c in cols if c in df.columns]
    return df.where(F.col(key).isNotNull()).select(key, *present)


def enrich(
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    locations: DataFrame,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Left joins on equal non-null keys; repeated dimension keys multiply lines.

    ``extra`` names fact columns carried through after the enriched columns.
    """
    cust = _keyed(
        customers,
        "customer_id",
        ["customer_name", "gender", "age", "city", "loyalty_tier", "first_purchase"],
    )
    prod = _keyed(products, "product_id", ["product_name", "category", "subcategory", "price", "base_cost"])
    st = _keyed(
        stores, "store_id", ["store_name", "store_type", "location_id", "store_area", "has_wifi", "has_ac"]
    )
    loc = _keyed(locations, "location_id", ["store_city", "state", "country"])
    st_loc = left_join_nullsafe_skew(st, loc, "location_id")
    facts = lines.select(
        "transaction_id", "ts", "store_id", "product_id", "customer_id", "quantity", "total_amount",
        *extra,
    )
    out = left_join_nullsafe_skew(facts, cust, "customer_id")
    out = left_join_nullsafe_skew(out, prod, "product_id")
    out = left_join_nullsafe_skew(out, st_loc, "store_id")
    return out.select(*[c for c in ENRICHED_COLUMNS if c in out.columns], *extra)
