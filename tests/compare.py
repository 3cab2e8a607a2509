"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

VIEW_TABLES = (
    "pos_transactions", "customers", "products", "stores", "locations", "employees", "stock_levels",
    "store_grants", "assistant_answers", "chart_values", "chat_messages",
)


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in VIEW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        return round(f, places)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def canonical(rows, places: int = 6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_df, data_dir: str, sql: str, places: int = 6) -> str | None:
    """None when equal; otherwise a short description of the first difference."""
    cols, drows = duck_rows(data_dir, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} duckdb {cols}"
    srows = [tuple(r) for r in spark_df.collect()]
    if len(srows) != len(drows):
        return f"row counts differ: spark {len(srows)} duckdb {len(drows)}"
    a, b = canonical(srows, places), canonical(drows, places)
    for x, y in zip(a, b):
        if x != y:
            return f"first difference: spark {x} duckdb {y}"
    return None
