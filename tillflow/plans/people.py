"""People behind customer registrations: who registered twice, and who wants to be forgotten."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.session import cut_lineage, new_run_dir
from tillflow.sources.tables import Sources

REMOVED = "[removed]"
WORD = r"[\p{L}\p{N}]+"
#: Details that, together with the letters of the name, tell that two registrations are one person.
EVIDENCE = (("phone",), ("city", "age"), ("city", "gender"), ("age", "gender"))


def same_people(registrations: DataFrame, key: Sequence[str], evidence: Sequence[Sequence[str]] = EVIDENCE) -> DataFrame:
    """``key`` of every registration and the least customer_id among those that are one person.

    Registrations belong together if their names have the same letters, in any case and
    order, so that swapped letters don't matter, and one set of ``evidence`` agrees.  Null or blank details
    agree with nothing.  Groups are joined through their details and not pair by pair, so a
    common name costs no more than a rare one.
    """
    tidy = {c: F.lower(F.regexp_replace(F.col(c).cast("string"), r"(?U)\s+", "")) for c in ("customer_name", "phone", "city", "age", "gender")}
    known = {c: F.when(v != "", v) for c, v in tidy.items()}
    letters = F.array_join(F.array_sort(F.split(known["customer_name"], "")), "")
    # concat is null as soon as one part is.
    details = [F.concat(F.lit(f"{i}|"), letters, *(F.concat(F.lit("|"), known[c]) for c in names)) for i, names in enumerate(evidence)]
    rows = cut_lineage(registrations.select(*key, F.col("customer_id").alias("person_id"), F.array_compact(F.array(*details)).alias("details")))
    while True:
        least = rows.select("person_id", F.explode("details").alias("detail")).groupBy("detail").agg(F.min("person_id").alias("least"))
        # Ids stand for themselves too, so a whole group moves when one of its members does.
        moved = rows.select("person_id", F.explode("details").alias("detail")).join(least, "detail").groupBy("person_id").agg(F.min("least").alias("least"))
        moved = cut_lineage(moved.where("least < person_id"))
        if moved.isEmpty():
            return rows.select(*key, "person_id")
        rows = cut_lineage(rows.join(moved, "person_id", "left").withColumn("person_id", F.coalesce("least", "person_id")).drop("least"))


def _phrases(words: str, longest: int) -> Column:
    """All runs of 1 to ``longest`` words, joined by single spaces."""

    def runs(n: int) -> Column:
        return F.transform(words, lambda _, i: F.when(i + n <= F.size(words), F.array_join(F.slice(words, i + 1, n), " ")))

    return F.array_compact(F.concat(*map(runs, range(1, longest + 1))))


def without_names(texts: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """``texts`` with every occurrence of a name replaced, whatever its case, unless a letter or digit touches it.

    ``names`` has a column customer_name.  Texts meet only names whose words they hold in
    order, by a join on those words.  Where names overlap, the one that starts first goes, and of
    those the longest.  Names without a letter or digit are passed over.
    """
    tidy = names.select(F.trim("customer_name").alias("name")).distinct()
    words_of = lambda c: F.regexp_extract_all(F.lower(c), F.lit(f"({WORD})"))
    words = words_of("name")
    tidy = cut_lineage(tidy.select("name", F.array_join(words, " ").alias("phrase"), F.size(words).alias("n")).where("n > 0"))
    longest = tidy.agg(F.max("n")).first()[0]
    if not longest:
        return texts
    mark = F.sha2(F.coalesce(column, F.lit("")), 256)
    once = texts.select(mark.alias("_mark"), column).dropDuplicates(["_mark"]).select("_mark", words_of(column).alias("words"))
    held = once.select("_mark", F.explode(_phrases("words", longest)).alias("phrase"))
    found = held.join(tidy, "phrase").groupBy("_mark").agg(F.array_sort(F.collect_set(F.struct((-F.length("name")).alias("n"), "name"))).alias("_names"))
    quoted = F.transform("_names", lambda n: F.concat(F.lit(r"\Q"), F.replace(n["name"], F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(quoted, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    cleaned = F.when(F.col("_names").isNull(), F.col(column)).otherwise(F.regexp_replace(column, pattern, F.lit(REMOVED)))
    return texts.withColumn("_mark", mark).join(found, "_mark", "left").withColumn(column, cleaned).drop("_mark", "_names")


def forget_customers(tables: dict[str, DataFrame], asked: Column, target: str) -> DataFrame:
    """Writes the tables without the customers whose customer_id meets ``asked``, and counts what changed.

    Their customer rows go; their sale lines stay, without customer, so revenue is unchanged; their
    names go from assistant answers and chats.
    """
    spark = tables["customers"].sparkSession
    asked = F.coalesce(asked, F.lit(False))
    names = tables["customers"].where(asked)
    old = lambda name, column: tables[name].withColumn("_old", F.col(column))
    cleaned = {
        "customers": tables["customers"].where(~asked).withColumn("_changed", F.lit(False)),
        "pos_transactions": tables["pos_transactions"].withColumn("_changed", asked).withColumn("customer_id", F.when(~F.col("_changed"), F.col("customer_id"))),
    }
    for name, column in (("assistant_answers", "response"), ("chat_messages", "text")):
        rows = without_names(old(name, column), column, names)
        cleaned[name] = rows.withColumn("_changed", ~F.col("_old").eqNullSafe(F.col(column))).drop("_old")
    counts = []
    for name, rows in cleaned.items():
        path = f"{target}/{name}.parquet"
        rows.write.partitionBy("_changed").parquet(path)
        kept = spark.read.schema(rows.schema).parquet(path).agg(F.count(F.lit(1)).alias("kept"), F.count_if("_changed").alias("changed_rows"))
        source = tables[name].agg(F.count(F.lit(1)).alias("source_rows"))
        counts.append(source.crossJoin(kept).select(F.lit(name).alias("table_name"), "source_rows", (F.col("source_rows") - F.col("kept")).alias("removed_rows"), "changed_rows"))
    return reduce(DataFrame.unionByName, counts)


def forget_customers_job(spark: SparkSession, source_dir: str, asked: Column | None = None) -> DataFrame:
    """Forgets the customers who asked; unless told otherwise, those whose id is divisible by 10."""
    src = Sources(spark, source_dir)
    tables = {t: src.table(t) for t in ("customers", "pos_transactions", "assistant_answers", "chat_messages")}
    return forget_customers(tables, F.col("customer_id") % 10 == 0 if asked is None else asked, new_run_dir(spark, "forgotten"))
