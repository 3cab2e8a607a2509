"""Customers registered twice, recommendations and erasure, on small made-up rows."""

import os

from pyspark.sql import functions as F

from tillflow.plans.people import forget_customers, same_people, without_names
from tillflow.plans.recommendations import recommend_items

CUSTOMERS = "customer_id bigint, customer_name string, phone string, city string, age int, gender string"


def test_registrations_of_one_person_share_the_least_id(spark):
    rows = [
        (5, "Amel Ben Ali", "12 34", "Tunis", 30, "F"), (2, "AEML  BEN ALI", "1234", None, None, None), (9, "amel ben ali", None, "tunis ", 30, None),
        (3, "Amel Ben Ali", None, "Sfax", 44, "F"), (4, "Amel Ben Ali", None, None, None, None), (6, "Omar", "1234", "Tunis", 30, "F"),
        (7, None, "1234", "Tunis", 30, "F"), (8, " ", "1234", "Tunis", 30, "F"), (5, "Amel Ben Ali", "12 34", "Tunis", 30, "F"),
    ]
    found = sorted((r.customer_id, r.person_id) for r in same_people(spark.createDataFrame(rows, CUSTOMERS), ["customer_id"]).collect())
    assert found == [(2, 2), (3, 3), (4, 4), (5, 2), (5, 2), (6, 6), (7, 7), (8, 8), (9, 2)]


def test_recommendations_come_from_similar_customers(spark):
    # Odd customers buy odd items, even ones even items; each leaves out two of its twelve.
    rows = [(c, i) for c in range(40) for i in range(24) if i % 2 == c % 2 and i // 2 not in (c // 2 % 12, (c // 2 + 5) % 12)]
    rows += [(99, i) for i in range(23)] + [(100, i) for i in range(24)] + [(None, 1), (1, None), (3, 1), (3, 1)]
    found = {}
    for r in recommend_items(spark.createDataFrame(rows, "customer_id bigint, item_id bigint"), k=2).orderBy("customer_id", "rank").collect():
        found.setdefault(r.customer_id, []).append(r.item_id)
    assert found.pop(99) == [23] and len(found) == 40
    assert all(set(items) == {i for i in range(24) if i % 2 == c % 2} - {i for d, i in rows if d == c} for c, items in found.items())
    assert recommend_items(spark.createDataFrame([], "customer_id bigint, item_id bigint")).count() == 0


def test_names_go_only_where_they_stand_alone(spark):
    names = spark.createDataFrame([(" Ann Lee ",), ("Ann",), ("Zoé O'Neil (b.)",), (None,), (" ",), (r"A\Eb",)], "customer_name string")
    texts = {
        "ANN LEE met ann.": "[removed] met [removed].", "Anna and Joann, Ann2": "Anna and Joann, Ann2", "": "", None: None,
        "(zoÉ o'neil (b.))": "([removed])", "Zoé O Neil b": "Zoé O Neil b", r"a\eB": "[removed]", "Ann  Lee": "[removed]  Lee",
    }
    found = without_names(spark.createDataFrame([(t,) for t in texts] * 2, "text string").withColumn("before", F.col("text")), "text", names).collect()
    assert len(found) == 2 * len(texts) and {r.before: r.text for r in found} == texts


def test_forgetting_customers_keeps_their_sale_lines(spark, scratch):
    tables = {
        "customers": spark.createDataFrame([(10, "Ann"), (10, "Ann"), (11, "Bob"), (20, None)], "customer_id bigint, customer_name string"),
        "pos_transactions": spark.createDataFrame([(1, 10, 5.0), (2, 11, 6.0), (3, None, 7.0)], "transaction_id bigint, customer_id bigint, total_amount double"),
        "assistant_answers": spark.createDataFrame([(1, "Ann and Bob"), (2, None)], "case_id bigint, response string"),
        "chat_messages": spark.createDataFrame([(1, "Bob"), (1, "ann"), (1, "ann")], "conv_id bigint, text string"),
    }
    asked = F.col("customer_id") % 10 == 0
    counts = {r.table_name: tuple(r)[1:] for r in forget_customers(tables, asked, os.path.join(scratch, "a")).collect()}
    assert counts == {"customers": (4, 3, 0), "pos_transactions": (3, 0, 1), "assistant_answers": (2, 0, 1), "chat_messages": (3, 0, 2)}
    kept = {t: spark.read.parquet(os.path.join(scratch, "a", f"{t}.parquet")).drop("_changed") for t in tables}
    assert sorted(map(tuple, kept["pos_transactions"].collect())) == [(1, None, 5.0), (2, 11, 6.0), (3, None, 7.0)]
    again = forget_customers(kept, asked, os.path.join(scratch, "b")).collect()
    assert all(r.removed_rows == r.changed_rows == 0 for r in again)
