"""Small documents for the corpus operators, odd rows included. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, n_words long"


def sentence(seed: int, words: int) -> str:
    chooser = random.Random(seed)
    return " ".join("".join(chooser.choices("abcdefgh", k=chooser.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, empty, null, very short and very long texts, a repeated row, a null id."""
    base, passage = sentence(1, 120), sentence(2, 30)
    rows = [(1, base), (2, base), (3, base + " tail end"), (4, "new start " + base + " tail"), (5, sentence(3, 50) + "\n" + passage)]
    rows += [(6, passage + "\n\t" + sentence(4, 40)), (7, sentence(5, 9) + " " + passage + " " + sentence(6, 5)), (8, ""), (9, None)]
    rows += [(10, " \n\t "), (11, "one two"), (12, "one two"), (13, sentence(7, 30_000)), (14, "é  ü x " + passage)]
    return [*rows, (14, "é  ü x " + passage), (None, base), (None, None)]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with extra columns whose names operators use for results."""
    rows = [(i, text, "en" if n % 2 else None, "s" if n % 3 else None, 0, 0.5, 7) for n, (i, text) in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(4)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
