"""Near duplicates and repeated passages against brute force over small texts."""

from __future__ import annotations

import re

import numpy as np

from evmart.llm.components import smallest_in_component
from evmart.llm.near_duplicates import keep_one_of_each_class, least_matches, near_duplicates
from evmart.llm.repeated_windows import _spread, remove_repeated_windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = WORD.findall(text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_links_equal_those_of_all_pairs(documents, texts):
    sets = [(i, shingles(text)) for i, text in texts if i is not None]
    expected = set()
    for n, (i, a) in enumerate(sets):
        linked = [m for m, (_, b) in enumerate(sets) if m != n and a and len(a & b) >= 0.8 * len(a | b)]
        # similarity is transitive among these texts, so a class is a row and its links
        expected.add((i, min([i, *(sets[m][0] for m in linked)]), len(linked)))
    found = [tuple(row) for row in near_duplicates(documents).collect()]
    assert {row for row in found if row[0] is not None} == expected
    assert sorted(row[1:] for row in found if row[0] is None) == [(None, 0), (None, 0)]


def test_one_document_of_each_class_stays(documents, texts):
    kept = [row.doc_id for row in keep_one_of_each_class(documents).collect()]
    assert sorted(i for i in kept if i is not None) == [1, 5, 6, 7, 8, 9, 10, 11, 13, 14, 14]


def test_no_documents(no_documents):
    assert near_duplicates(no_documents).count() == 0
    assert remove_repeated_windows(no_documents).count() == 0


def test_pruning_keeps_pairs_that_can_still_qualify():
    least = least_matches(0.8, 1e-5)
    assert list(least) == sorted(least) and 0 < least[0] < 20 and least[-1] < 100


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = smallest_in_component(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 1) for i in range(1, 41)} | {(i, 100) for i in range(100, 120)}
    assert len(found) == 60


def test_passages_go_where_an_earlier_document_has_them(documents, texts):
    first: dict[tuple[str, ...], int] = {}
    rows = [(i, WORD.findall(text or "")) for i, text in texts]
    for i, words in rows:
        for k in range(len(words) - 12):
            if i is not None:
                first[tuple(words[k : k + 13])] = min(i, first.get(tuple(words[k : k + 13]), i))
    expected = []
    for i, words in rows:
        gone = {k + j for k in range(len(words) - 12) for j in range(13) if i is not None and first[tuple(words[k : k + 13])] < i}
        expected.append((i or 0, len(words), len(gone), [w for k, w in enumerate(words) if k not in gone]))
    found = remove_repeated_windows(documents).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in found) == sorted(expected)
    assert [r.text for r in found if r.doc_id == 13] == [texts[12][1]]


def test_ids_with_a_common_factor_fall_into_all_parts():
    for parts in (16, 97, 1000):
        ids = np.arange(200_000) * parts
        sizes = np.bincount(_spread(ids) % parts, minlength=parts)
        assert sizes.max() < 2 * len(ids) / parts
