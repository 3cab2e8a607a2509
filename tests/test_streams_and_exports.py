"""Streaming loads survive restarts, stock merges are order-free, exports round-trip."""

import datetime as dt
import os
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import POS_ROWS, POS_SCHEMA
from tillflow.sources.export import read_csv, validate_export, write_csv
from tillflow.streaming import lags
from tillflow.streaming import loads as L


def _source_with_batches(spark, root):
    """The fixture lines plus a late repeat, stored as three files of one table."""
    rows = list(POS_ROWS)
    late = list(rows[0])
    late[-1] = late[-1].replace(day=20)  # the same transaction re-delivered later
    rows.append(tuple(late))
    df = spark.createDataFrame(rows, POS_SCHEMA)
    folder = os.path.join(root, "pos_transactions.parquet")
    for part in (df.where("transaction_id <= 3"), df.where("transaction_id > 3"), spark.createDataFrame([tuple(late)], POS_SCHEMA)):
        part.coalesce(1).write.mode("append").parquet(folder)
    return df


def test_incremental_load_dedupes_and_restarts(spark, scratch):
    src = os.path.join(scratch, "src")
    _source_with_batches(spark, src)
    pattern_root = os.path.join(src, "pos_transactions.parquet")
    # The stream is told to read one file per trigger, so the three files arrive as three batches.
    target, cp = os.path.join(scratch, "t"), os.path.join(scratch, "cp")
    first = L.incremental_transaction_load(spark, src, target, cp, max_files=1).collect()
    again = L.incremental_transaction_load(spark, src, target, cp, max_files=1).collect()
    assert sorted(r.transaction_id for r in first) == [1, 2, 3, 4, 5, 6, 7]
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    bad = [r for r in first if r.transaction_id == 7][0]
    assert bad.ts is None and bad.is_valid is False
    assert os.path.isdir(pattern_root)


def test_small_files_share_a_batch(spark, scratch):
    src, target = os.path.join(scratch, "src"), os.path.join(scratch, "t")
    _source_with_batches(spark, src)
    found = L.incremental_transaction_load(spark, src, target, os.path.join(scratch, "cp")).collect()
    assert sorted(r.transaction_id for r in found) == [1, 2, 3, 4, 5, 6, 7]
    assert [f for f in os.listdir(target) if f.startswith("batch=")] == ["batch=0"]


def test_daily_store_revenue_counts_repeats_once(spark, scratch):
    src = os.path.join(scratch, "src")
    _source_with_batches(spark, src)
    state, cp = os.path.join(scratch, "s"), os.path.join(scratch, "cp")
    got = {(r.store_id, str(r.day)): (r.revenue, r.lines) for r in L.streaming_daily_store_revenue(spark, src, state, cp, max_files=1).collect()}
    assert got[(1, "2024-01-01")] == (10.0, 1)
    assert (9, "2024-03-02") in got and len(got) == 6
    again = {(r.store_id, str(r.day)): (r.revenue, r.lines) for r in L.streaming_daily_store_revenue(spark, src, state, cp, max_files=1).collect()}
    assert again == got


def test_lag_features_look_back_across_batches_and_restarts(spark, scratch):
    first = dict(zip((f.split()[0] for f in POS_SCHEMA.split(", ")), POS_ROWS[0]))
    start = first["loaded_at"]
    source = os.path.join(scratch, "src")
    sold = [1, None, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12]

    def deliver(numbers, late=0):
        rows = [{**first, "transaction_id": n, "quantity": None if sold[n] is None else Decimal(sold[n]), "loaded_at": start + dt.timedelta(hours=n + late)} for n in numbers]
        lines = spark.createDataFrame([tuple(r.values()) for r in rows], POS_SCHEMA)
        lines.coalesce(1).write.mode("append").parquet(os.path.join(source, "pos_transactions.parquet"))
        found = lags.streaming_lag_features(spark, source, os.path.join(scratch, "t"), os.path.join(scratch, "cp"), max_files=1)
        return {r.transaction_id: r for r in found.collect()}

    early = deliver([0, 1, 2])
    deliver([3, 4, 1], late=20)
    found = deliver(range(5, 12), late=40)
    assert len(found) == 12 and all(found[n] == early[n] for n in early)
    for n, row in found.items():
        known = [v for v in sold[max(n - 7, 0) : n] if v is not None]
        assert row.lag_1 == (sold[n - 1] if n else None) and row.lag_7 == (sold[n - 7] if n >= 7 else None)
        assert row.rolling_mean_7 == (pytest.approx(statistics.mean(known)) if known else None)
        assert row.rolling_std_7 == (pytest.approx(statistics.stdev(known)) if len(known) > 1 else None)


def test_a_batch_reads_only_the_id_ranges_it_touches(spark, scratch):
    ids = lambda *numbers: spark.createDataFrame([(n * L.ID_RANGE,) for n in numbers], "transaction_id bigint")
    L.with_id_range(ids(1, 2, 3)).write.partitionBy("id_range").parquet(os.path.join(scratch, "batch=0", "attempt=a"))
    new = L.unseen(spark, ids(3, 4), scratch, "transaction_id bigint, id_range bigint")
    assert [r.transaction_id for r in new.collect()] == [4 * L.ID_RANGE]
    plan = new._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(id_range" in plan or "PartitionFilters: [id_range" in plan, plan


def test_stock_merge_is_order_free_and_idempotent(spark):
    t = dt.datetime(2024, 1, 1)
    schema = "stock_id bigint, product_id bigint, store_id bigint, stock_quantity decimal(12,3), min_threshold decimal(12,3), updated_at timestamp_ntz"
    rows = [
        (1, 1, 1, Decimal("5"), None, t),
        (2, 1, 1, Decimal("-2"), Decimal("1"), t.replace(day=2)),
        (3, 1, 1, Decimal("7"), Decimal("1"), t.replace(day=2)),  # same time: greater stock_id wins
        (4, 2, 1, Decimal("1"), None, t),
        (5, None, 1, Decimal("1"), None, t),
        (6, 2, 1, Decimal("9"), None, None),
    ]
    log = spark.createDataFrame(rows, schema)
    a, b = log.where("stock_id <= 3"), log.where("stock_id > 3")
    one = sorted(map(tuple, L.merge_stock(L.merge_stock(None, a), b).collect()))
    other = sorted(map(tuple, L.merge_stock(L.merge_stock(None, b), a).collect()))
    twice = sorted(map(tuple, L.merge_stock(L.merge_stock(L.merge_stock(None, a), b), b).collect()))
    assert one == other == twice
    assert [r[2] for r in one] == [3, 4]


def test_csv_export_round_trip(spark, scratch):
    # Text with commas, quotes and a line break, made up for the test.
    df = spark.createDataFrame([(1, 'a, "quoted"\nline'), (2, None)], "id bigint, text string")
    path = write_csv(df, os.path.join(scratch, "out.csv"))
    v = validate_export(spark, path, ["text", "id"]).first()
    assert v.valid and v.row_count == 2 and v.column_count == 2 and v.missing == [] and v.extra == []
    w = validate_export(spark, path, ["id", "other"]).first()
    assert not w.valid and w.missing == ["other"] and w.extra == ["text"]
    gone = validate_export(spark, os.path.join(scratch, "absent.csv"), ["id"]).first()
    assert (gone.valid, gone.row_count, gone.column_count) == (False, 0, 0)


def test_a_half_written_batch_is_loaded_again(spark, scratch):
    src, target = os.path.join(scratch, "src"), os.path.join(scratch, "t")
    lines = _source_with_batches(spark, src)
    L.append_new_transactions(spark, lines.where("transaction_id <= 3"), 0, target)
    left = L.new_attempt(f"{target}/batch=1")  # a stop leaves data files without the finishing marker
    L.canonical_load_rows(lines.where("transaction_id = 4")).write.parquet(left)
    os.remove(os.path.join(left, "_SUCCESS"))
    assert not L.committed(spark, f"{target}/batch=1")
    for _ in range(2):
        L.append_new_transactions(spark, lines.where("transaction_id > 3"), 1, target)
    got = [r.transaction_id for r in L.read_finished(spark, target, L.LOAD_SCHEMA).collect()]
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7]


def test_csv_export_keeps_padding(spark, scratch):
    df = spark.createDataFrame([("  Ana ",)], "name string")
    path = write_csv(df, os.path.join(scratch, "padded.csv"))
    assert read_csv(spark, path).first().name == "  Ana "
