"""A small hand-made sale-line table with the awkward cases the reports must handle.

Stores 1 (Alpha) and 2 (Beta); products 1 (Drinks, cost 4) and 2 (Food, cost 20).
Line 6 sells an unknown store's unknown product to no customer; line 7 has an
unreadable time.  The rows are invented for the tests.
"""

import datetime as dt
from decimal import Decimal

POS_SCHEMA = (
    "transaction_id bigint, product_id bigint, store_id bigint, customer_id bigint, employee_id bigint, "
    "ts string, quantity decimal(12,3), unit_price decimal(12,2), discount double, "
    "total_amount decimal(12,2), payment_method string, loaded_at timestamp_ntz"
)

LOADED = dt.datetime(2024, 4, 1)

POS_ROWS = [
    (1, 1, 1, 1, 1, "2024-01-01 09:00:00", Decimal("1"), Decimal("10"), 0.0, Decimal("10"), "cash", LOADED),
    (2, 1, 1, 2, 1, "2024-01-20 18:30:00", Decimal("2"), Decimal("10"), 0.0, Decimal("20"), "card", LOADED),
    (3, 2, 2, 1, 1, "2024-02-04 23:00:00", Decimal("1"), Decimal("30"), 0.0, Decimal("30"), "card", LOADED),
    (4, 2, 2, 3, 1, " 2024-02-05T01:00:00", Decimal("2"), Decimal("30"), 0.0, Decimal("60"), "CASH ", LOADED),
    (5, 1, 1, 4, 1, "2024-03-01 12:00:00", Decimal("4"), Decimal("10"), 0.0, Decimal("40"), "cash", LOADED),
    (6, 9, 9, None, 1, "2024-03-02 08:00:00", Decimal("1"), Decimal("50"), 0.0, Decimal("50"), None, LOADED),
    (7, 1, 1, 2, 1, "not a date", Decimal("1"), Decimal("10"), 0.0, Decimal("10"), "cash", LOADED),
]

STORES_SCHEMA = (
    "store_id bigint, store_name string, location_id bigint, store_type string, operating_time string, "
    "store_area double, has_wifi int, has_ac int, manager_name string"
)
STORES_ROWS = [
    (1, "Alpha", 1, "A", "08:00-22:00", 150.0, 1, 0, "m1"),
    (2, "Beta", 1, "B", "24/7", 600.0, 0, None, "m2"),
]

PRODUCTS_SCHEMA = (
    "product_id bigint, product_name string, description string, category string, subcategory string, "
    "base_cost decimal(12,2), price decimal(12,2)"
)
PRODUCTS_ROWS = [
    (1, "Water", "", "Drinks", "Still", Decimal("4"), Decimal("10")),
    (2, "Bread", "", "Food", "Bakery", Decimal("20"), Decimal("30")),
]


def frames(spark):
    return (
        spark.createDataFrame(POS_ROWS, POS_SCHEMA),
        spark.createDataFrame(STORES_ROWS, STORES_SCHEMA),
        spark.createDataFrame(PRODUCTS_ROWS, PRODUCTS_SCHEMA),
    )

CUSTOMERS_SCHEMA = (
    "customer_id bigint, customer_name string, gender string, age int, phone string, city string, occupation_group string, "
    "loyalty_tier string, first_purchase date, is_loyalty_program_member string"
)
CUSTOMERS_ROWS = [
    (1, "Ana", "F", 80, None, "Tunis", None, None, None, "1"),
    (2, "Ben", "M", 30, None, "Sfax", None, None, None, "yes"),
    (3, "Cleo", "F", 70, None, "Gafsa", None, None, None, None),
    (4, "Dan", "M", None, None, None, None, None, None, "0"),
    (5, "Eve", "F", 90, None, "Nabeul", None, None, None, "1"),  # never buys
]

ANSWERS_SCHEMA = "case_id bigint, run_id bigint, mode string, question_no int, question string, response string, latency_s double, asked_at timestamp_ntz"
# Questions with answers made up for the tests.
ANSWERS = [
    ("fast", 1, "How many unique stores are there?", "There are 2", 1.0),
    ("fast", 2, "Who is the oldest client?", "The oldest is Ana.", 1.0),
    ("fast", 3, "Plot sales by product category", "Here is the plot", 1.0),
    ("fast", 4, "Name 3 clients", "'Ana', 'Ben', 'Dan'", None),
    ("fast", 5, "List client addresses", "Cities: Sfax", 1.0),
    ("fast", 6, "What is the total sales amount across all stores?", "Total 210.5", 1.0),
    ("fast", 7, "Which store has the highest sales, and what is the amount?", "Beta with 90.0", 1.0),
    ("fast", 8, "Summarize the average age of clients by city.", "Tunis 80, Sfax 30, Gafsa 70", 1.0),
    ("fast", 9, "Which clients are 80 years old?", None, 1.0),
    ("slow", 1, "How many unique stores are there?", "about 3", 3.0),
]


def write_shop(spark, folder: str) -> str:
    """All source tables of the made-up shop, as one folder of Parquet tables; employees have no rows."""
    pos, stores, products = frames(spark)
    answers = [(i, 1, mode, no, question, response, latency, LOADED) for i, (mode, no, question, response, latency) in enumerate(ANSWERS, 1)]
    tables = {
        "pos_transactions": pos,
        "stores": stores,
        "products": products,
        "customers": spark.createDataFrame(CUSTOMERS_ROWS, CUSTOMERS_SCHEMA),
        "locations": spark.createDataFrame([(1, "Main St", "Tunis", "T", "TN")], "location_id bigint, address string, store_city string, state string, country string"),
        "employees": spark.createDataFrame([], "employee_id bigint, position string, store_id bigint"),
        "stock_levels": spark.createDataFrame(
            [(1, 1, 1, Decimal("5"), None, LOADED)],
            "stock_id bigint, product_id bigint, store_id bigint, stock_quantity decimal(12,3), min_threshold decimal(12,3), updated_at timestamp_ntz",
        ),
        "store_grants": spark.createDataFrame([("ann", "admin", None)], "username string, role string, store_id bigint"),
        "assistant_answers": spark.createDataFrame(answers, ANSWERS_SCHEMA),
        "chart_values": spark.createDataFrame([(3, "drinks", 70.0), (3, "FOOD", 90.0)], "case_id bigint, label string, value double"),
        "chat_messages": spark.createDataFrame([(1, 1, "user", "hi", LOADED)], "conv_id bigint, turn int, role string, text string, sent_at timestamp_ntz"),
    }
    for name, rows in tables.items():
        rows.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
