"""Mixing document sources to target weights by hash thresholds.

Every document has a fixed place on a hash line.  A source's budget becomes a
threshold on that line: documents below it are taken.  Histograms of words by
source and hash range show in which range the threshold falls, and only that
range is looked at more finely, so documents are never sorted.  Budgets of one
source are nested: a document in the smaller one is in the larger one too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.tables import stored, table

WEIGHTS = (5, 2, 1)
HASH_BITS = 60
STEP_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def place(doc_id: str = "doc_id") -> Column:
    """A document's fixed place on the hash line, 0 to 2^60 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(doc_id)), 64 - HASH_BITS)


def word_count(text: Column) -> Column:
    """Words parted by ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Each source's size and target words: (source, source_size, target).

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words.  A target stops at ``most`` times its source's
    size, and the others share the excess by weight.  Sources that stop are
    those with the least size per weight, so one pass in that order finds them.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").isNull(), F.encode("source", "utf-8"))
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left_words = share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = weighed.withColumn("level", left_words / left_weight).withColumn("limit", most * F.col("source_size"))
    stops = F.col("weight") * F.col("level") >= F.col("limit")
    shared = F.min(F.when(~stops, F.struct(F.col("source_size") / F.col("weight"), "level"))).over(everything)["level"]
    return level.select(
        "source", "source_size", F.when(stops, F.col("limit")).otherwise(F.col("weight") * shared).alias("target")
    )


def thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Adds to budgets (source, budget, words) the hash place below which documents are taken.

    ``sizes`` has source, size and place.  The last document is taken when that
    brings the sum nearer to the budget.  Documents at one place go together.
    """
    state = budgets.withColumns({"start": F.lit(0).cast("bigint"), "taken": F.lit(0).cast("bigint"), "width": F.lit(0).cast("bigint")})
    for bits in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        ranges = sizes.withColumn("first", F.shiftleft(F.shiftright("place", bits), bits))
        if bits < HASH_BITS - STEP_BITS:
            edges = state.select("source", F.col("start").alias("first_above")).distinct()
            above = F.shiftleft(F.shiftright("place", bits + STEP_BITS), bits + STEP_BITS)
            ranges = ranges.withColumn("above", above).alias("r").join(
                edges.alias("e"), F.expr("r.source <=> e.source and r.above = e.first_above"), "left_semi"
            )
        histogram = ranges.groupBy("source", "first").agg(
            F.sum("size").alias("size"), (F.min("place") != F.max("place")).alias("mixed")
        )
        found = state.alias("s").join(
            histogram.alias("h"),
            F.expr(f"s.source <=> h.source and h.first >= s.start and h.first < s.start + {1 << (bits + STEP_BITS)}"),
            "left",
        )
        key = Window.partitionBy("source", "budget")
        running = F.coalesce(F.sum("size").over(key.orderBy("first")), F.lit(0)) + F.col("taken")
        found = found.select("s.source", "budget", "words", "taken", "first", "size", "mixed").withColumn("sum", running)
        # The edge range is the first one that reaches the budget, or the last one if none does.
        rank = F.row_number().over(key.orderBy(F.col("sum") < F.col("words"), F.when(F.col("sum") < F.col("words"), -F.col("first")).otherwise(F.col("first"))))
        state = stored(
            found.withColumn("rank", rank)
            .where("rank = 1")
            .select(
                "source",
                "budget",
                "words",
                F.coalesce("first", F.lit(0)).alias("start"),
                (F.col("sum") - F.coalesce("size", F.lit(0))).alias("taken"),
                F.coalesce("size", F.lit(0)).alias("width"),
                F.coalesce("mixed", F.lit(False)).alias("mixed"),
            ),
            "mix-thresholds",
        )
        if state.where("mixed").isEmpty():
            break
        state = state.drop("mixed")
    nearer = F.col("words") - F.col("taken") >= F.col("taken") + F.col("width") - F.col("words")
    past_edge = F.col("start") + F.lit(1 << bits)
    return state.select("source", "budget", F.when(nearer & (F.col("words") > 0), past_edge).otherwise(F.col("start")).alias("below"))


def mix(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = 1.5, most: int = 2) -> DataFrame:
    """One row per source: source_size, target, and ``below``, the hash threshold of each repeat.

    A document is taken once for every threshold above its place.
    """
    goals = targets(sizes, weights, share, most)
    repeats = goals.select("source", "source_size", "target", F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("budget"))
    words = F.greatest(F.lit(0.0), F.least(F.col("source_size"), F.col("target") - F.col("budget") * F.col("source_size")))
    budgets = stored(repeats.withColumn("words", words), "mix-budgets")
    edges = thresholds(sizes, budgets.select("source", "budget", "words"))
    # A full budget takes everything, wherever its last document lies.
    full = F.col("b.words") >= F.col("b.source_size")
    below = F.when(full & (F.col("b.words") > 0), F.lit(1 << HASH_BITS)).otherwise(F.col("t.below"))
    joined = budgets.alias("b").join(edges.alias("t"), F.expr("b.source <=> t.source and b.budget = t.budget"))
    return stored(
        joined.groupBy("b.source", "source_size", "target").agg(F.sort_array(F.collect_list(below)).alias("below")),
        "mix",
    )


def repeats(place: Column, below: Column) -> Column:
    """How often the mix takes a document."""
    return F.size(F.filter(below, lambda edge: place < edge))


def mix_sources(spark: SparkSession, source: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target.

    Null texts have no words; documents without a source form a source of their
    own.  Repeated document ids are taken together.
    """
    sizes = stored(
        table(spark, source, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"), place().alias("place")),
        "mix-sizes",
    )
    plan = mix(sizes)
    return (
        sizes.alias("d")
        .join(plan.alias("m"), F.expr("d.source <=> m.source"))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * repeats(F.col("place"), F.col("below"))).alias("taken"))
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as the mix takes them: some repeated, some left out, with their own columns."""
    sizes = stored(docs.select("source", word_count(F.col("text")).alias("size"), place().alias("place")), "mix-sizes")
    plan = mix(sizes).select(F.col("source").alias("mix_source"), "below")
    often = repeats(place(), F.col("m.below"))
    joined = docs.alias("d").join(plan.alias("m"), F.expr("d.source <=> m.mix_source"))
    return joined.where(often > 0).select("d.*", F.explode(F.sequence(F.lit(1), often)).alias("mix_repeat")).drop("mix_repeat")
