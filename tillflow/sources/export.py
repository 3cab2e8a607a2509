"""CSV export and export validation.

Exports are UTF-8 CSV with a header row, fields quoted and quotes doubled as in
RFC 4180, so a text with commas, quotes or line breaks reads back as one field.
Validation reads the file back with Spark's CSV reader (multi-line records on)
and compares the header with the expected columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "encoding": "UTF-8"}
# Spark trims text values in CSV unless told not to.
CSV_OPTIONS |= {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str) -> str:
    """Writes ``df`` as CSV files under ``path`` (which must not exist yet)."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def validate_export(spark: SparkSession, path: str, expected: Sequence[str]) -> DataFrame:
    """One row: valid, missing, extra, row_count, column_count."""
    schema = "valid boolean, missing array<string>, extra array<string>, row_count bigint, column_count int"
    try:
        data = read_csv(spark, path)
        header = list(data.columns)
    except AnalysisException:
        return spark.createDataFrame([(False, [], [], 0, 0)], schema)
    exp = sorted(set(expected))
    got = sorted(set(header))
    counted = data.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(
        F.lit(set(exp) == set(got)).alias("valid"),
        F.array_sort(F.array_except(F.array(*[F.lit(c) for c in exp]), F.array(*[F.lit(c) for c in got]))).cast("array<string>").alias("missing"),
        F.array_sort(F.array_except(F.array(*[F.lit(c) for c in got]), F.array(*[F.lit(c) for c in exp]))).cast("array<string>").alias("extra"),
        F.col("row_count").cast("long").alias("row_count"),
        F.lit(len(header)).cast("int").alias("column_count"),
    )
