"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, source) and returns a DataFrame, which is written
as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillflow.llm import language_id, packing, simhash_dedup, source_mix, toxicity
from tillflow.llm.tables import stored, table, training_fold


def drop_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that a model trained on the labelled ones does not find toxic."""
    model = toxicity.fit(docs.where(training_fold()), table(spark, source, "labels"))
    return toxicity.drop_toxic(docs, model)


def keep_identified(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents in a language that the model recognises."""
    return language_id.keep_identified(docs, language_id.fit(docs.where(training_fold())))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents repeated or left out so that sources come to their target weights."""
    return source_mix.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(packing.document_pieces(docs, ranks_file))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_identified),
    ("near-duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Applies all stages to the documents."""
    docs = table(spark, source, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source), f"corpus-{name}")
    return docs
