"""Mixing sources to target weights by hash thresholds, without sorting documents.

Each document has a fixed place, a 48-bit hash of its id. A source takes whole
rounds of all its documents, and one more copy of those whose place lies below
a threshold. The threshold comes from histograms: words are summed by source
and bucket of places, the bucket where the budget runs out is found, and only
that bucket is divided further, four times over. Thresholds for one, two or
three copies are nested, so a larger target only ever adds words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.llm.common import WORD, free_name, read_table
from canvass.operators.ranking import distributed_row_number
from canvass.sources.storage import stage

WEIGHTS = (1.0, 2.0, 3.0)
MOST_COPIES = 3
PLACE_BITS = 48
LEVEL_BITS = 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place_of(doc_id: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(11), doc_id), 64 - PLACE_BITS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, size)`` rows.

    Sources in code point order, NULL last, take the weights in turn and share
    the sum of all sizes by them. A target stops at ``most_copies`` times the
    source's size; the excess goes to the others by weight until none is above.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = distributed_row_number(per_source, [], [F.col("source").asc_nulls_last()], "rank")
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("rank") - 1) % len(weights) + 1)
    ranked = stage(ranked.select("source", "source_size", weight.alias("weight")), "mixing")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    most = F.col("source_size") * float(most_copies)
    # Words for each unit of weight. It only rises as sources reach their most, so this ends.
    rate, full = 0.0, -1
    while True:
        free = most > F.col("weight") * rate
        row = ranked.agg(
            F.sum(F.when(free, F.col("weight"))), F.sum(F.when(~free, most)), F.count(F.when(~free, 1))
        ).first()
        if row[0] is None or row[2] == full:
            break
        full = row[2]
        rate = (total - (row[1] or 0.0)) / row[0]
    return ranked.select("source", "source_size", F.least(most, F.col("weight") * rate).alias("target"))


def mixing_plan(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``(source, source_size, target, rounds, below)`` from ``(source, size, place)`` rows.

    Documents of the source are taken ``rounds`` times, and once more if their
    place is smaller than ``below``. What a source takes differs from its
    target by half the words at one place at most.
    """
    targets = source_targets(sizes, weights, most_copies)
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stage(targets.withColumn("rounds", rounds.cast("long")), "mixing")
    bound = plan.select("source", F.lit(0).cast("long").alias("bucket"), (F.col("target") - F.col("rounds") * F.col("source_size")).alias("left"))
    for level in range(PLACE_BITS // LEVEL_BITS):
        known, deeper = PLACE_BITS - level * LEVEL_BITS, PLACE_BITS - (level + 1) * LEVEL_BITS
        bound = bound.select(F.col("source").alias("s"), F.col("bucket").alias("within"), "left")
        inside = sizes.join(bound, F.col("source").eqNullSafe(F.col("s")) & (F.shiftright("place", known) == F.col("within")))
        sums = inside.groupBy("source", F.shiftright("place", deeper).alias("bucket")).agg(F.sum("size").alias("size"), F.first("left").alias("left"))
        in_order = Window.partitionBy("source").orderBy("bucket")  # at most 4096 buckets of a source
        sums = sums.withColumn("before", F.sum("size").over(in_order) - F.col("size"))
        last = sums.where(F.col("before") <= F.col("left")).groupBy("source").agg(F.max_by(F.struct("bucket", "before", "size", "left"), "bucket").alias("b"))
        bound = stage(last.select("source", "b.bucket", (F.col("b.left") - F.col("b.before")).alias("left"), "b.size"), "mixing")
    below = F.col("bucket") + F.when(F.col("left") * 2 >= F.col("size"), 1).otherwise(0)
    bound = bound.select(F.col("source").alias("s"), below.alias("below"))
    plan = plan.join(bound, F.col("source").eqNullSafe(F.col("s")), "left").drop("s").withColumn("below", F.coalesce("below", F.lit(0)))
    # Written, the plan has a known size, so Spark sends it to the documents and not them to it.
    return stage(plan, "mixing")


def _copies(place: Column, most_copies: int) -> Column:
    return F.least(F.lit(most_copies), F.col("rounds") + F.when(place < F.col("below"), 1).otherwise(0))


def _sizes(docs: DataFrame) -> DataFrame:
    return stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place_of(F.col("doc_id")).alias("place")), "mixing")


def mixture(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``, one row for each row of ``docs``.

    ``size`` counts the document's words, ``taken`` those that the mix takes,
    repeats counted. Rows with the same doc_id share a place and are taken
    together. Reruns over the same rows agree. Documents without words have
    size 0 and add nothing; an empty table gives an empty result.
    """
    sizes = _sizes(docs)
    plan = mixing_plan(sizes, weights, most_copies).withColumnRenamed("source", "s")
    out = sizes.join(plan, F.col("source").eqNullSafe(F.col("s")))
    return out.select("doc_id", "size", "source_size", "target", (F.col("size") * _copies(F.col("place"), most_copies)).alias("taken"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``docs`` as the mix takes them: each row as many times as its copies, none if left out.

    Only the plan, one row per source, meets the documents; they are neither
    sorted nor grouped. Documents without words are left out.
    """
    size, source = free_name(docs, "size"), free_name(docs, "mixed_source")
    plan = mixing_plan(_sizes(docs), weights, most_copies)
    plan = plan.select(F.col("source").alias(source), F.struct("rounds", "below").alias(size))
    copies = F.least(
        F.lit(most_copies),
        F.col(f"{size}.rounds") + F.when(place_of(F.col("doc_id")) < F.col(f"{size}.below"), 1).otherwise(0),
    )
    has_words = F.coalesce(F.col("text"), F.lit("")).rlike(WORD)
    taken = docs.join(plan, docs["source"].eqNullSafe(F.col(source))).where(has_words)
    again = F.explode(F.array_repeat(F.lit(True), copies.cast("int"))).alias(free_name(docs, "again"))
    return taken.select(*[f"`{c}`" for c in docs.columns], again).select(*[f"`{c}`" for c in docs.columns])


def document_mixture(spark, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of all sources takes."""
    return mixture(read_table(spark, data_dir, "documents"))
