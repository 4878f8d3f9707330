"""Quality rules whose cutoffs limit, with confidence, how many good documents they reject.

Each rule rejects documents with a statistic at or above a cutoff.  Whole sets of
cutoffs are tested on labelled documents in a fixed order, each set stricter than the one
before, until one can't be shown to reject fewer good documents than allowed, by an exact
binomial bound; the set before it holds.  Testing in a fixed order up to the first failure
needs no correction for the number of sets.  Each stratum of text length has its own
sets, and the error allowed is divided by the number of strata (Bonferroni).  A stratum
with fewer than about 200 good documents proves nothing: it gets no cutoff and loses nothing.

Everything is a column expression; no Python runs on the documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evmart.session import shared_root

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
FEWEST_WORDS = 20
MOST_REPEATED = 0.3
FALSE_REJECTION = 0.02
CONFIDENCE = 0.95
LENGTH_BOUNDS = (100, 400)
"""Words at which the strata begin: short, medium and long texts."""
CUTOFFS = {
    "symbols_per_word": (0.8, 0.5, 0.3, 0.2, 0.1, 0.05),
    "capitals": (0.8, 0.5, 0.3, 0.2, 0.1),
    "word_length": (20.0, 15.0, 12.0, 10.0, 9.0, 8.0),
    "repeated_lines": (0.7, 0.5, 0.3, 0.2, 0.1),
    "repeated_words": (0.25, 0.2, 0.15, 0.1, 0.05),
}
"""Cutoffs from loose to strict.  Rules are tightened one after the other, repetition last, since good texts repeat themselves too."""


def _is_repeated(place: Column, i: Column) -> Column:
    """Whether a neighbour in the column ``places``, sorted by hash, has the same hash."""
    return F.coalesce(place.hash == F.get("places", i - 1).hash, F.lit(False)) | F.coalesce(
        place.hash == F.get("places", i + 1).hash, F.lit(False)
    )


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules need, for every whole text.

    ``n_words``; ``word_chars``, their characters; ``n_symbols``; ``n_lines`` with a
    word and ``n_dup_lines``, those equal to an earlier one; ``n_repeat_words``,
    words in windows of eight that the text has twice or more; ``n_capitals``.
    All are 0 for null and empty texts.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    read = documents.select(
        "doc_id",
        F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
        lines.alias("lines"),
        F.transform(words, lambda word: F.xxhash64(word)).alias("words"),
    )
    count = F.size("words").cast("long")
    windows = F.transform(
        F.sequence(F.lit(1), F.size("words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW))
    )
    counted = read.select(
        "doc_id",
        count.alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_capitals",
        F.when(count >= WINDOW, windows).otherwise(F.array().cast("array<long>")).alias("windows"),
    )
    # each step is a column of its own: an expression inside a lambda would run for every element
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    hashed = F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
    placed = (
        counted.withColumn("places", F.when(repeats, F.sort_array(hashed)))
        .drop("windows")
        .withColumn("covered", F.sort_array(F.transform(F.filter("places", _is_repeated), lambda x: x.place)))
        .drop("places")
    )
    steps = F.transform("covered", lambda x, i: F.coalesce(F.least(F.get("covered", i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(steps, F.lit(0).cast("long"), lambda sum_, step: sum_ + step)
    return placed.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("covered")


def rule_values() -> dict[str, Column]:
    """The statistic that each rule compares with its cutoff, from the counts of ``measure``."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
        "capitals": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
    }


def stratum() -> Column:
    """Number of the length stratum of a text."""
    return sum((F.col("n_words") >= bound).cast("int") for bound in LENGTH_BOUNDS)


def binomial_tail(successes: Column, trials: Column, chance: float) -> Column:
    """Probability of at most ``successes`` in ``trials``; 1 from the expected number on.

    A true rate of ``chance`` or more would show so few successes with at most this
    probability, so the exact upper bound of the rate is below ``chance`` where
    the tail is below the error allowed.
    """
    odds = F.log(F.lit(chance / (1 - chance)))
    start = F.struct(
        (trials * F.log(F.lit(1 - chance))).alias("term"), F.exp(trials * F.log(F.lit(1 - chance))).alias("total")
    )

    def add(state: Column, k: Column) -> Column:
        term = state.term + F.log((trials - k + 1) / k) + odds
        return F.struct(term.alias("term"), (state.total + F.exp(term)).alias("total"))

    tail = F.aggregate(F.when(successes > 0, F.sequence(F.lit(1).cast("long"), successes)).otherwise(F.array().cast("array<long>")), start, add)
    return F.when(successes < trials * chance, tail.total).otherwise(1.0)


def cutoff_sets() -> list[dict[str, float]]:
    """The sets of cutoffs in the order of their tests, each with one rule tightened."""
    sets: list[dict[str, float]] = [{}]
    for rule, cutoffs in CUTOFFS.items():
        looser = sets[-1]
        sets += [looser | {rule: cutoff} for cutoff in cutoffs]
    return sets[1:]


def rejects(cutoffs: dict[str, float]) -> Column:
    """Whether one of the rules rejects a document."""
    values = rule_values()
    return reduce(Column.__or__, (values[rule] >= cutoff for rule, cutoff in cutoffs.items()), F.lit(False))


def last_safe(tails: list[float], error: float) -> int:
    """How many tests in a row succeed from the first on."""
    return next((i for i, tail in enumerate(tails) if tail > error), len(tails))


def choose_cutoffs(
    measured: DataFrame, good: DataFrame, false_rejection: float = FALSE_REJECTION, confidence: float = CONFIDENCE
) -> dict[int, dict[str, float]]:
    """Cutoffs by stratum and rule, from the documents whose ids ``good`` lists.

    Only a few counts for each stratum reach the driver.
    """
    sets = cutoff_sets()
    eligible = measured.where(~base_failed()).join(good.select("doc_id").distinct(), "doc_id")
    counts = eligible.groupBy(stratum().alias("stratum")).agg(
        F.count("*").alias("trials"), F.array(*(F.count_if(rejects(cutoffs)) for cutoffs in sets)).alias("rejected")
    )
    tails = counts.select("stratum", "trials", F.posexplode("rejected").alias("number", "rejected")).select(
        "stratum", "number", binomial_tail(F.col("rejected"), F.col("trials"), false_rejection).alias("tail")
    )
    by_stratum: dict[int, list[float]] = {}
    for row in tails.orderBy("stratum", "number").collect():
        by_stratum.setdefault(row.stratum, []).append(row.tail)
    error = (1 - confidence) / (len(LENGTH_BOUNDS) + 1)
    safe = {number: last_safe(tails, error) for number, tails in by_stratum.items()}
    return {number: sets[count - 1] for number, count in safe.items() if count}


def base_failed() -> Column:
    """Whether a text is too short or mostly repeats itself; such texts are rejected without a cutoff."""
    return (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > round(100 * MOST_REPEATED) * F.col("n_words")
    )


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts of ``measure`` for every document, with ``base_failed`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality``; documents of quality 1 are the good ones.
    """
    shared_root(documents.sparkSession)
    measured = measure(documents).checkpoint()
    cutoffs = choose_cutoffs(measured, labels.where("quality = 1"))
    rejected = F.lit(False)
    for number, rules in cutoffs.items():
        rejected = rejected | ((stratum() == number) & rejects(rules))
    return measured.withColumns({"base_failed": base_failed(), "kept": ~base_failed() & ~rejected})
