"""Reading input tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.session import new_run_dir


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the files, so a lost executor costs a re-read and not the
    work before it, and Spark plans joins from the table's true size.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def training_fold(doc_id: str = "doc_id"):
    """True for documents that models may learn from; the other quarter is held out."""
    return ~held_out(doc_id)


def held_out(doc_id: str = "doc_id"):
    """True where crc32 of the id as text leaves 2 when divided by 4; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def hash_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows, the same on every run; every row if there are no more.

    Rows are chosen by a hash of their key, so nothing is sorted or moved.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < math.ceil(1e6 * rows / total))


def text_slices(texts: pd.Series, characters: int = 4_000_000) -> Iterator[tuple[int, list[str]]]:
    """Cuts a batch between texts, so that a slice holds about so many characters.

    Gives the position of each slice's first text and its texts, null as empty.
    A longer text stays whole, in a slice of its own.
    """
    part: list[str] = []
    held = first = 0
    for i, text in enumerate(texts):
        text = text or ""
        if part and held + len(text) > characters:
            yield first, part
            part, held, first = [], 0, i
        part.append(text)
        held += len(text)
    if part:
        yield first, part
