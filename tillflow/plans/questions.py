"""Answers questions in plain words about the enriched sales table.

A question names a measure and a column, and may name one of the column's
values: "What is the number of sales for category drinks?", "What is the total
sales by store city?", "Which store name has the highest number of clients?".
All questions are read and answered together: the measures are computed once for
every value of every column, and each question takes its rows from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What may be asked for, and the columns that it may be asked by.
MEASURES = ("total sales", "number of sales", "number of clients")
COLUMNS = {"category": "category", "store name": "store_name", "store city": "store_city"}


def measures_by_value(enriched: DataFrame) -> DataFrame:
    """Every measure for every value of every column: (column, label, measure, answer).

    Values count as one if they differ only in case or outer spaces; null and
    blank ones are left out.
    """
    values = F.array(*(F.struct(F.lit(name).alias("column"), F.lower(F.trim(column)).alias("label")) for name, column in COLUMNS.items()))
    lines = enriched.select("customer_id", "total_amount", F.inline(values)).where("label <> ''")
    per_client = lines.groupBy("column", "label", "customer_id").agg(F.sum("total_amount").alias("amount"), F.count("*").alias("lines"))
    totals = per_client.groupBy("column", "label").agg(
        F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("total sales"),
        F.sum("lines").cast("double").alias("number of sales"),
        F.count("customer_id").cast("double").alias("number of clients"),
    )
    return totals.unpivot(["column", "label"], list(MEASURES), "measure", "answer")


def read_questions(questions: DataFrame) -> DataFrame:
    """What each question asks for: measure, column, scope ("by", "for" or "highest") and value; nulls if unreadable."""
    measure, column = "|".join(MEASURES), "|".join(COLUMNS)
    forms = {
        "by": (rf"^what is the ({measure}) by ({column})()\?$", 1, 2),
        "for": (rf"(?s)^what is the ({measure}) for ({column}) (.+)\?$", 1, 2),
        "highest": (rf"^which ({column}) has the highest ({measure})()\?$", 2, 1),
    }
    text = F.lower(F.trim("question"))
    read = F.coalesce(*(
        F.when(
            text.rlike(form),
            F.struct(
                F.regexp_extract(text, form, m).alias("measure"), F.regexp_extract(text, form, c).alias("column"),
                F.lit(scope).alias("scope"), F.trim(F.regexp_extract(text, form, 3)).alias("value"),
            ),
        )
        for scope, (form, m, c) in forms.items()
    ))
    return questions.select("question", read.alias("read")).select("question", "read.*")


def answer_questions(questions: DataFrame, enriched: DataFrame) -> DataFrame:
    """One row per question and value in its answer: question, understood, label, answer.

    A question that can't be read, or names a value that the table lacks, gives one
    row with ``understood`` false.  Equal highest answers go to the first label in
    code point order.
    """
    place = F.row_number().over(Window.partitionBy("column", "measure").orderBy(F.desc("answer"), "label"))
    scope = lambda name, value: F.struct(F.lit(name).alias("scope"), value.alias("value"))
    scopes = F.array(scope("for", F.col("label")), scope("by", F.lit("")), scope("highest", F.lit("")))
    answers = measures_by_value(enriched).withColumn("place", place).select("*", F.inline(scopes))
    answers = answers.where("scope <> 'highest' or place = 1").drop("place")
    found = read_questions(questions.select("question").distinct()).join(answers, ["measure", "column", "scope", "value"], "left")
    return found.select("question", F.col("label").isNotNull().alias("understood"), "label", "answer")
