"""Saved model runs: one winner in every report, and a refit only when the source changes."""

import json

import pytest

from tests.fixtures import write_shop
from tillflow.plans.features import build_feature_matrix
from tillflow.sources.tables import Sources

SETTINGS = {"models": ["baseline", "ridge", "gbt"], "trials": 4, "months_ahead": 1}


def test_feature_table_of_a_small_shop_by_hand(spark, scratch):
    rows = build_feature_matrix(Sources(spark, write_shop(spark, f"{scratch}/shop")), scale=False, periods=1).collect()
    lines = {r.transaction_id: r for r in rows if r.part != "future"}
    # Six readable lines: positions 0 to 2 train, 3 validation, 4 and 5 test.
    assert {i: (r.position, r.part) for i, r in lines.items()} == {
        1: (0, "train"), 2: (1, "train"), 3: (2, "train"), 4: (3, "validation"), 5: (4, "test"), 6: (5, "test")
    }
    # Lines 1 to 3 cost 10, 10 and 30, and their buyers are 80, 30 and 80 years old.
    assert (lines[6].price, lines[6].age, lines[5].age) == (10, 80, 80)
    assert (lines[4].profit_amount, lines[4].lag_1, lines[5].lag_1) == (10, 1, 2)
    assert (lines[1].customer_frequency, lines[2].customer_frequency, lines[1].loyalty_member, lines[2].loyalty_member) == (2, 1, 1, 0)
    # Drinks, Food, Unknown.
    assert [lines[i].category_encoded for i in (1, 3, 6)] == [0, 1, 2]
    future = [r for r in rows if r.part == "future"]
    assert len(future) == 3 * 30 and {r.hour for r in future} == {18}
    assert len({(r.product_id, r.ts) for r in future}) == len({r.position for r in future}) == 90
    assert all((r.month, r.day, r.dayofweek, r.hour_x_dayofweek) == (r.ts.month, r.ts.day, r.ts.weekday(), 18 * r.ts.weekday()) for r in future)
    coming = min((r for r in future if r.product_id == 1), key=lambda r: r.ts)
    assert (str(coming.ts), coming.y, coming.lag_1, coming.price, coming.age) == ("2024-03-03 18:00:00", None, 4, 10, 80)
