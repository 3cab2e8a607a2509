"""Date-range figures, answers to questions, mapping proposals and reloads on small made-up rows."""

import datetime as dt
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillflow.plans.daily_summaries import daily_summaries, range_figures
from tillflow.plans.questions import answer_questions
from tillflow.sources.proposals import propose_mapping
from tillflow.sources.reload import block_list, read_blocks, reload_changes


def test_range_figures_come_near_the_exact_ones(spark):
    rng = np.random.default_rng(1)
    days = [dt.datetime(2024, 1, 1) + dt.timedelta(days=int(d), hours=9) for d in rng.integers(0, 120, 6000)]
    rows = [(int(s), d, int(c), float(a)) for s, d, c, a in zip(rng.integers(1, 3, 6000), days, rng.integers(0, 900, 6000), rng.integers(1, 500, 6000))]
    rows += [(1, days[0], None, None), (3, dt.datetime(2024, 1, 5), None, None), (None, dt.datetime(2024, 5, 10), 1, 5.0)]
    lines = spark.createDataFrame(rows, "store_id bigint, ts timestamp_ntz, customer_id bigint, total_amount double")
    ranges = {"january": (dt.date(2024, 1, 1), dt.date(2024, 1, 31))}
    found = {(r.range_name, r.store_id): r for r in range_figures(daily_summaries(lines), ranges).collect()}
    first = {"january": dt.date(2024, 1, 1), "30": dt.date(2024, 4, 10), "90": dt.date(2024, 2, 10), "all": dt.date(2024, 1, 1)}
    for name, start in first.items():
        end = dt.date(2024, 1, 31) if name == "january" else dt.date(2024, 5, 10)
        for store in (1, 2):
            own = [r for r in rows if r[0] == store and start <= r[1].date() <= end]
            amounts = [r[3] for r in own if r[3] is not None]
            r = found[name, store]
            assert (r.line_count, r.revenue) == (len(own), sum(amounts))
            assert r.customers == pytest.approx(len({r[2] for r in own} - {None}), rel=0.05)
            assert statistics.quantiles(amounts, n=100)[46] <= r.median_amount <= statistics.quantiles(amounts, n=100)[52]
    empty = found["january", 3]
    assert (empty.revenue, empty.line_count, empty.customers, empty.median_amount) == (0.0, 1, 0, None)
    assert ("30", 3) not in found


def test_questions_get_the_answers_worked_out_by_hand(spark):
    sales = [
        (1, 10.0, "Drinks", "Alpha", "Tunis"), (2, 5.0, " drinks", "Beta", "Sfax"), (1, None, "Food for two?", "Alpha", None),
        (None, 15.0, "food for two?", "Beta", " "), (3, 1.0, None, "Beta", "Tunis"),
    ]
    enriched = spark.createDataFrame(sales, "customer_id bigint, total_amount double, category string, store_name string, store_city string")
    expected = {
        "What is the total sales for category drinks?": {"drinks": 15.0},
        "what is the NUMBER of sales for category Food for two??": {"food for two?": 2.0},
        "What is the number of clients by store name?": {"alpha": 1.0, "beta": 2.0},
        "What is the total sales by store city?": {"tunis": 11.0, "sfax": 5.0},
        "Which category has the highest total sales?": {"drinks": 15.0},
        "Which store name has the highest number of sales?": {"beta": 3.0},
        "What is the total sales for category cars?": None,
        "Will sales grow next year?": None,
        "": None,
    }
    found = {q: {} for q in expected}
    for r in answer_questions(spark.createDataFrame([(q,) for q in expected], "question string"), enriched).collect():
        assert r.understood == (r.label is not None)
        found[r.question][r.label] = r.answer
    assert found == {q: a or {None: None} for q, a in expected.items()}


def test_renamed_columns_are_recognised_by_their_values(spark):
    people = spark.createDataFrame([(i, f"Name {i % 70}", i % 2, 1 - i % 2 if i % 3 else None) for i in range(300)], "id bigint, name string, flag int, other int")
    sold = spark.createDataFrame([(1000 + i, i % 90, None) for i in range(500)], "no bigint, id bigint, note string")
    new = {
        "x": sold.select(F.col("id").alias("a"), F.lit(None).cast("string").alias("b"), F.col("no").alias("c"), F.concat(F.lit("?"), "no").alias("d")),
        "y": people.where("id % 10 > 0").select(F.concat(F.lit(" "), F.upper("name")).alias("a"), F.col("id").cast("string").alias("b")),
    }
    found = {(r.source_table, r.source_column): (r.table_name, r.column_name) for r in propose_mapping(spark, new, {"people": people, "sold": sold}).collect()}
    assert found == {
        ("x", "a"): ("sold", "id"), ("x", "b"): (None, None), ("x", "c"): ("sold", "no"), ("x", "d"): (None, None),
        ("y", "a"): ("people", "name"), ("y", "b"): ("people", "id"),
    }


def test_a_reload_writes_only_changed_blocks(spark, scratch):
    first = spark.range(4000).select("id", (F.col("id") % 7).cast("string").alias("block"), F.lit(None).cast("int").alias("x"))
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert reload_changes(first, scratch) == (4000, 4000, 0, 4000)
    assert reload_changes(first.repartition(3), scratch) == (4000, 0, 0, 0)
    paths = {r.path for r in block_list(spark, scratch).collect()}
    changed = first.withColumn("block", F.when(F.col("id") == 1234, "new").otherwise(F.col("block")))
    changed = changed.unionByName(changed.where("id = 1234")).unionByName(first.limit(1).withColumn("id", F.lit(None).cast("bigint")))
    assert reload_changes(changed, scratch) == (4002, 3, 1, 102)
    assert rows(read_blocks(spark, scratch)) == rows(changed)
    assert len({r.path for r in block_list(spark, scratch).collect()} - paths) == 2
    assert reload_changes(changed.where("id >= 100"), scratch)[1:] == (0, 101, 0)
    assert rows(read_blocks(spark, scratch)) == rows(changed.where("id >= 100"))
    assert reload_changes(first.limit(0), scratch)[:2] == (0, 0) and read_blocks(spark, scratch).count() == 0
