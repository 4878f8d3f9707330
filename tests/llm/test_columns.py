"""Columns of the caller whose names operators might use for themselves come back unchanged."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from evmart.llm import language_id, mixing, near_duplicates, repeated_windows, rule_ensemble

NAMES = ["label", "letters", "spare_id", "whole", "of_source", "cut", "part", "statistics", "block", "words", "key", "class_id"]


@pytest.fixture(scope="module")
def crowded(documents):
    return documents.withColumns({name: F.concat(F.lit(name), F.coalesce("doc_id", F.lit(-1))) for name in NAMES}).cache()


def operators(documents):
    ensemble = rule_ensemble.train(documents, documents.select("doc_id", (F.col("doc_id") % 2).alias("quality")))
    model = language_id.train(documents)
    return {
        "score": rule_ensemble.score(documents, ensemble),
        "language": language_id.predict_language(documents, model),
        "near duplicates": near_duplicates.keep_one_of_each_class(documents),
        "mixture": mixing.mix_sources(documents),
        "passages": repeated_windows.remove_repeated_windows(documents),
    }


def test_other_columns_stay(crowded):
    expected = {tuple(row) for row in crowded.select("doc_id", *NAMES).collect()}
    for name, result in operators(crowded).items():
        found = {tuple(row) for row in result.select("doc_id", *NAMES).collect()}
        assert found == expected if name != "near duplicates" else found < expected, name
        assert set(result.columns) >= set(crowded.columns) - {"score", "n_words"}
