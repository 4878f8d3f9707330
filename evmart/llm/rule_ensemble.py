"""A quality classifier made of short rules over text statistics.

A forest of shallow trees proposes rules: every path from a root is a conjunction
of thresholds.  A logistic model with a lasso penalty weighs them and drops most.
What remains is compiled into one Spark column expression, so scoring runs inside
the scan of the documents.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evmart.llm.columns import spare_name
from evmart.session import shared_root

TRAINING_ROWS = 10_000
"""Labelled documents the ensemble is fitted on, at most: those with the smallest hashed ids."""
TREES = 20
DEPTH = 3
PENALTY = 0.001


class Rule(NamedTuple):
    """Thresholds that must all hold: statistic number, whether it must lie above, threshold."""

    bounds: tuple[tuple[int, bool, float], ...]

    def column(self, statistics: list[Column]) -> Column:
        tests = [statistics[i] > value if above else statistics[i] <= value for i, above, value in self.bounds]
        return reduce(and_, tests).cast("double")


class Ensemble(NamedTuple):
    rules: list[tuple[Rule, float]]
    intercept: float


def text_statistics(text: Column | str) -> dict[str, Column]:
    """Statistics of a whole text, all finite; those of an empty or null text are 0 or constants."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, " ")
    count = F.size(words)

    def share(characters: str) -> Column:
        return F.regexp_count(text, F.lit(f"[{characters}]")) / size

    return {
        "word_length": F.length(text) / count,
        "distinct_words": F.size(F.array_distinct(words)) / count,
        "echoed_words": F.regexp_count(text, F.lit(r"(?<!\S)(\S++)\s+\1(?!\S)")) / count,
        "line_length": F.length(text) / F.size(F.split(text, "\n")),
        "capitals": share("A-Z"),
        "symbols": share(r"#*$%&<>~^=+\\{}\[\]@_"),
        "bars": share("|"),
        "exclamations": share("!?"),
        "stops": share(".,;:"),
    }


def _paths(node, above: tuple = ()) -> set[Rule]:
    """The conjunctions that lead from the root of a fitted tree to each of its nodes."""
    found = {Rule(tuple(sorted(set(above))))} if above else set()
    if node.subtreeDepth():
        index, value = node.split().featureIndex(), node.split().threshold()
        found |= _paths(node.leftChild(), (*above, (index, False, value)))
        found |= _paths(node.rightChild(), (*above, (index, True, value)))
    return found


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> Ensemble:
    """Fits an ensemble that tells label 1 from label 0, from the texts of labelled documents alone.

    Labels without a value or a document are left out.  If all labels agree, no
    rule remains and the intercept says which label it is; without any label,
    every score is one half.
    """
    shared_root(documents.sparkSession)
    chosen = (
        labels.where(F.col(label).isin(0, 1))
        .select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(rows)
    )
    # at most `rows` pairs of numbers, so the broadcast has a fixed bound
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    statistics = F.array(*text_statistics("text").values())
    sample = texts.select("label", statistics.alias("statistics")).repartition(4).checkpoint()
    seen = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(seen) < 2:
        return Ensemble([], {1.0: 10.0, 0.0: -10.0}[next(iter(seen))] if seen else 0.0)
    vectors = sample.withColumn("features", array_to_vector("statistics"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, minInstancesPerNode=10).fit(vectors)
    rules = sorted(set().union(*(_paths(tree._java_obj.rootNode()) for tree in forest.trees)))
    places = [F.col("statistics")[i] for i in range(len(text_statistics("text")))]
    held = sample.select("label", array_to_vector(F.array(*(r.column(places) for r in rules))).alias("features"))
    held = held.checkpoint()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=40).fit(held)
    weighted = [(rule, float(w)) for rule, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w]
    return Ensemble(weighted, float(lasso.intercept))


def score(documents: DataFrame, ensemble: Ensemble) -> DataFrame:
    """The documents with ``score``, the probability of label 1; a column of that name is replaced.

    Null texts score as empty ones.
    """
    statistics = F.array(*text_statistics("text").values())
    # as a generated row the statistics are worked out once; the optimizer would copy them into every rule and filter
    added = spare_name(documents, "statistics")
    measured = documents.drop("score").select("*", F.explode(F.array(statistics)).alias(added))
    places = [F.col(added)[i] for i in range(len(text_statistics("text")))]
    total = F.lit(ensemble.intercept)
    for rule, weight in ensemble.rules:
        total = total + rule.column(places) * weight
    return measured.withColumn("score", 1 / (1 + F.exp(-total))).drop(added)
