"""Mixing sources by temperature, and laying the mixture out as a sequence of documents.

A source's weight is its share of all words raised to an exponent: 1 keeps the
shares, 0 makes all sources equal.  The exponent is found by bisection so that the
mixture reaches an entropy or no source repeats too often.  Each source then
goes through whole passes of its documents and, for the rest of its budget,
through the first blocks of one more, each pass in an order of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evmart.llm.columns import spare_name
from evmart.operators.sizing import broadcast_if_small
from evmart.session import shared_root

MOST_REPEATS = 1.5
BLOCKS = 1024
"""Blocks of a partial pass; its budget is met to within one of them."""
SECTIONS = 16
STEPS = 6


def count_words(text: Column | str) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _measure(exponent: Column, entropy: float | None) -> Column:
    """What grows as the exponent falls: the mixture's entropy in bits, or the repeats of the smallest source."""
    if entropy is None:
        return F.pow(F.max("words") / F.min("words"), 1 - exponent)
    raised = F.pow(F.col("words").cast("double"), exponent)
    return F.log2(F.sum(raised)) - exponent * F.sum(raised * F.log2("words")) / F.sum(raised)


def find_exponent(sources: DataFrame, most_repeats: float = MOST_REPEATS, entropy: float | None = None) -> float:
    """The exponent in [0, 1] at which the sources (``words`` each) meet the target.

    Without ``entropy``: the smallest exponent at which the least source repeats at
    most ``most_repeats`` times while the largest is used once.  With it: the
    largest exponent whose mixture has that entropy, or 0 if none has.  Each pass
    over the sources narrows the bracket sixteenfold.
    """
    limit = most_repeats if entropy is None else entropy
    low, high = 0.0, 1.0
    positive = sources.where("words > 0")
    for _ in range(STEPS):
        points = [low + (high - low) * k / SECTIONS for k in range(SECTIONS + 1)]
        values = positive.agg(*(_measure(F.lit(p), entropy).alias(f"p{k}") for k, p in enumerate(points))).first()
        if values[0] is None:
            return 1.0
        if values[0] <= limit:
            return low
        last = max(k for k, value in enumerate(values) if value > limit)
        if last == SECTIONS:
            return high
        low, high = points[last], points[last + 1]
    return low if entropy is not None else high


def mix_sources(
    documents: DataFrame,
    most_repeats: float = MOST_REPEATS,
    entropy: float | None = None,
    budget: int | None = None,
) -> DataFrame:
    """The documents of the mixture with ``n_words``, ``mix_pass`` and ``mix_order``, in no order yet.

    A document is there once for each pass of its source that reaches it;
    ``mix_order`` puts the mixture in a random order that is the same in every run.
    ``budget`` is the number of words wanted; by default it is the least at which
    every document appears, so none is lost.  A null source is a source.  Texts
    without words are kept, in each pass that takes their block.  Columns with the
    names of the added ones are replaced.
    """
    shared_root(documents.sparkSession)
    documents = documents.drop("n_words", "mix_pass", "mix_order")
    block = F.pmod(F.xxhash64("doc_id", F.lit("partial")), F.lit(BLOCKS))
    blocks = (
        documents.select("source", block.alias("block"), count_words("text").alias("words"))
        .groupBy("source", "block")
        .agg(F.sum("words").alias("words"))
        .checkpoint()
    )
    sources = blocks.groupBy("source").agg(F.sum("words").alias("words"))
    exponent = find_exponent(sources, most_repeats, entropy)
    raised = F.pow(F.col("words").cast("double"), F.lit(exponent))
    largest, total = sources.where("words > 0").agg(F.max("words"), F.sum(raised)).first()
    # words of the mixture for each unit of a source's raised share
    scale = (budget / total if budget is not None else largest ** (1 - exponent)) if largest else 0.0
    passes = F.when(F.col("words") > 0, scale * raised / F.col("words")).otherwise(1.0)
    # repeats within a rounding error of a whole number are whole
    passes = F.when(F.abs(passes - F.round(passes)) < 1e-9, F.round(passes)).otherwise(passes)
    plan = sources.select(
        F.col("source").alias("of_source"),
        F.floor(passes).cast("int").alias("whole"),
        ((passes - F.floor(passes)) * F.col("words")).alias("rest"),
    )
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("block"))
    taken = (
        blocks.withColumn("so_far", so_far)
        .join(plan, F.col("source").eqNullSafe(F.col("of_source")))
        .groupBy("of_source")
        .agg(F.first("whole").alias("whole"), F.max(F.when(F.col("so_far") <= F.col("rest"), F.col("block"))).alias("cut"))
        .select("of_source", "whole", F.coalesce("cut", F.lit(-1)).alias("cut"))
    )
    of_source, whole, cut = (spare_name(documents, name) for name in taken.columns)
    taken = taken.toDF(of_source, whole, cut)
    mixed = documents.join(broadcast_if_small(taken), F.col("source").eqNullSafe(F.col(of_source)))
    repeats = F.col(whole) + ((F.col(cut) >= 0) & (block <= F.col(cut))).cast("int")
    return (
        mixed.withColumn("mix_pass", F.explode(F.when(repeats > 0, F.sequence(F.lit(0), repeats - 1))))
        .withColumn("mix_order", F.xxhash64("doc_id", "mix_pass"))
        .withColumn("n_words", count_words("text"))
        .drop(of_source, whole, cut)
    )


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The mixture dealt out at random: each partition is a block of it, in random order."""
    return mixed.repartition("mix_order").sortWithinPartitions("mix_order")
