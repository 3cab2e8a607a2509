"""Products for each customer that customers with similar purchases bought."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.ranking import global_positions
from tillflow.session import cut_lineage

RECOMMENDED = "customer_id bigint, rank int, item_id bigint, score double"


def _best_unbought(model: ALSModel, customers: DataFrame, bought: DataFrame, wanted: int) -> DataFrame:
    """Of each customer's ``wanted`` best items, those not yet bought, as (user, item, score)."""
    best = model.recommendForUserSubset(customers, wanted)
    rows = best.select("user", F.inline("recommendations")).withColumnRenamed("rating", "score")
    return rows.join(bought, ["user", "item"], "left_anti")


def recommend_items(purchases: DataFrame, k: int = 5, factors: int = 8, seed: int = 7) -> DataFrame:
    """The ``k`` items each customer is likeliest to buy next, best first; never one already bought.

    ``purchases`` has customer_id and item_id, one row per purchase; rows without either
    don't count.  Customers and items get short vectors from a factorisation of who bought what
    how often.  Customers who bought most of their best items are searched again among
    more, up to all items, so a list is short only if nothing else is left to buy.
    """
    counts = purchases.dropna(subset=["customer_id", "item_id"]).groupBy("customer_id", "item_id").agg(F.count(F.lit(1)).cast("float").alias("times"))
    counts = cut_lineage(counts)
    if counts.isEmpty():
        return purchases.sparkSession.createDataFrame([], RECOMMENDED)
    # The factorisation takes ids that fit 32 bits.
    users = global_positions(counts.select("customer_id").distinct(), ["customer_id"], "user")
    items = global_positions(counts.select("item_id").distinct(), ["item_id"], "item")
    numbered = counts.join(users, "customer_id").join(items, "item_id")
    bought = cut_lineage(numbered.select(F.col("user").cast("int"), F.col("item").cast("int"), "times"))
    als = ALS(rank=factors, maxIter=10, regParam=0.05, alpha=10.0, implicitPrefs=True, userCol="user", itemCol="item", ratingCol="times", seed=seed)
    model = als.fit(bought)
    all_items, wanted = items.count(), 8 * k
    waiting, found = bought.select("user").distinct(), None
    while True:
        rows = cut_lineage(_best_unbought(model, waiting, bought.select("user", "item"), min(wanted, all_items)))
        enough = rows.groupBy("user").count().where(F.col("count") >= k).select("user")
        last = wanted >= all_items
        done = rows if last else rows.join(enough, "user", "left_semi")
        found = done if found is None else found.unionByName(done)
        if last:
            break
        waiting, wanted = cut_lineage(waiting.join(enough, "user", "left_anti")), 8 * wanted
        if waiting.isEmpty():
            break
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    named = best.join(users, "user").join(items, "item")
    return named.select("customer_id", "rank", "item_id", F.col("score").cast("double").alias("score"))
