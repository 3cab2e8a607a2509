"""Display labels for stores and products, and skew-safe dimension joins.

Dimension tables can repeat a key with edited attributes.  A label is the
greatest non-null name per key (code point order, which is Spark's binary string
order), so a repeated key never multiplies fact rows.  Reports aggregate fact
rows by key first and attach labels to the much smaller per-key result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_name_per_key(dim: DataFrame, key: str, name: str) -> DataFrame:
    """(key, name): the greatest non-null name of each key."""
    return dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(name).alias(name))


def with_display(
    keyed: DataFrame,
    dim: DataFrame,
    key: str,
    name: str,
    display: str,
    prefix: str,
) -> DataFrame:
    """Adds ``name`` (null when unknown) and ``display`` (name, else prefix + id)."""
    names = one_name_per_key(dim, key, name)
    return keyed.join(names, key, "left").withColumn(
        display,
        F.coalesce(F.col(name), F.concat(F.lit(prefix), F.col(key).cast("string"))),
    )


def store_display(keyed: DataFrame, stores: DataFrame) -> DataFrame:
    """Adds ``store_name`` and ``store_display`` ('Store <id>' when unknown)."""
    return with_display(keyed, stores, "store_id", "store_name", "store_display", "Store ")


def product_display(keyed: DataFrame, products: DataFrame) -> DataFrame:
    """Adds ``product_name`` ('Product <id>' when unknown) to rows keyed by product."""
    names = one_name_per_key(products, "product_id", "product_name").withColumnRenamed(
        "product_name", "_pname"
    )
    return (
        keyed.join(names, "product_id", "left")
        .withColumn(
            "product_name",
            F.coalesce(
                F.col("_pname"),
                F.concat(F.lit("Product "), F.col("product_id").cast("string")),
            ),
        )
        .drop("_pname")
    )


def left_join_nullsafe_skew(fact: DataFrame, dim: DataFrame, key: str, spread: int = 4096) -> DataFrame:
    """``fact LEFT JOIN dim USING (key)`` where null keys do not pile up in one task.

    Null keys match nothing, yet a shuffled join hashes them all to one
    partition; a fact table where a fifth of the lines lack a customer would
    put that fifth in one task.  The join runs on (k, is_null): a null key's k
    is a hash of the row spread over ``spread`` values, and its is_null flag
    never equals the dimension's, so it still matches nothing.  One scan, one
    join, no union.
    """
    salt = F.xxhash64(*[F.col(c) for c in fact.columns]) % spread
    f = fact.withColumn("_jk", F.coalesce(F.col(key), salt)).withColumn("_jn", F.col(key).isNull())
    d = dim.withColumnRenamed(key, "_jk").withColumn("_jn", F.lit(False))
    return f.join(d, ["_jk", "_jn"], "left").drop("_jk", "_jn")
