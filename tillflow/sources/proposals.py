"""Proposes which known table and column each column of a new database belongs to, by values alone.

Every column is sketched by MinHash: its distinct values are dealt into buckets
and each bucket keeps the least hash.  Columns that share many values share many
of these hashes.  The new tables are then matched with the known ones, and within
each pair of tables the columns, one to one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1024
#: Columns that share a smaller part of their distinct values stay unmapped.
LEAST_SHARED = 0.2
PROPOSAL = "source_table string, source_column string, table_name string, column_name string"


def column_sketches(df: DataFrame, table: str, buckets: int = BUCKETS) -> DataFrame:
    """The least hash in every bucket of every column's non-null values, read in one pass.

    Case and outer spaces don't matter.  ``times`` counts the rows with that value,
    which tells columns with the same few values apart.
    """
    cells = F.array(*(F.struct(F.lit(c).alias("column"), F.xxhash64(F.lower(F.upper(F.trim(F.col(f"`{c}`").cast("string"))))).alias("h"), F.col(f"`{c}`").isNotNull().alias("known")) for c in df.columns))
    values = df.select(F.inline(cells)).where("known")
    counted = values.groupBy("column", F.pmod("h", F.lit(buckets)).alias("bucket")).agg(F.min("h").alias("least"), F.count("*").alias("times"))
    return counted.select(F.lit(table).alias("table"), "column", "bucket", "least", "times")


def column_likeness(new: DataFrame, known: DataFrame) -> DataFrame:
    """How many of their distinct values two columns share (0 to 1), and the same of the rows per bucket."""
    own = lambda df, side: df.groupBy("table", "column").agg(F.count("*").alias("filled")).select(*(F.col(c).alias(f"{side}_{c}") for c in ("table", "column", "filled")))
    a, b = new.alias("a"), known.alias("b")
    met = a.join(b, "bucket").groupBy(*(F.col(f"{x}.{c}").alias(f"{side}_{c}") for x, side in (("a", "new"), ("b", "known")) for c in ("table", "column"))).agg(
        F.count("*").alias("both"),
        F.count_if(F.expr("a.least = b.least")).alias("same"),
        F.count_if(F.expr("a.least = b.least and a.times = b.times")).alias("same_times"),
    )
    met = met.where("same > 0").join(own(new, "new"), ["new_table", "new_column"]).join(own(known, "known"), ["known_table", "known_column"])
    either = F.col("new_filled") + F.col("known_filled") - F.col("both")
    return met.select("new_table", "new_column", "known_table", "known_column", (F.col("same") / either).alias("shared"), (F.col("same_times") / either).alias("alike"))


def one_to_one(scores: Mapping[tuple[str, str], object]) -> dict[str, str]:
    """Pairs off left and right names, the best-scored pair first; ties go to the first names."""
    left, right, pairs = set(), set(), {}
    for (a, b), _ in sorted(sorted(scores.items()), key=lambda x: x[1], reverse=True):
        if a not in left and b not in right:
            pairs[a] = b
            left.add(a)
            right.add(b)
    return pairs


def propose_mapping(spark: SparkSession, new: Mapping[str, DataFrame], known: Mapping[str, DataFrame], least_shared: float = LEAST_SHARED) -> DataFrame:
    """One row per column of the new tables with the known table and column it belongs to, or nulls.

    Each new table goes to one known table and each known column is used at most
    once.  Only one likeness per pair of columns reaches the driver.
    """
    def sketches(tables: Mapping[str, DataFrame]) -> DataFrame:
        out = None
        for name, df in tables.items():
            own = column_sketches(df, name)
            out = own if out is None else out.unionByName(own)
        return out

    likeness: dict[tuple[str, str], dict[tuple[str, str], tuple[float, float]]] = defaultdict(dict)
    for r in column_likeness(sketches(new), sketches(known)).collect():
        if r.shared >= least_shared:
            likeness[r.new_table, r.known_table][r.new_column, r.known_column] = (r.shared, r.alike)
    columns = {tables: one_to_one(scores) for tables, scores in likeness.items()}
    fit = {tables: sum(sum(likeness[tables][pair]) for pair in pairs.items()) for tables, pairs in columns.items()}
    goes_to = one_to_one(fit)
    rows = []
    for name, df in new.items():
        target = goes_to.get(name)
        pairs = columns.get((name, target), {})
        rows += [(name, c, target if c in pairs else None, pairs.get(c)) for c in df.columns]
    return spark.createDataFrame(rows, PROPOSAL)
