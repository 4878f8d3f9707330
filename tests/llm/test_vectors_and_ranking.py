"""Vector codes, tiled nearest neighbours and ranked documents against brute-force versions. All rows are made up."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from evmart.llm import ranked_search, tile_search, vector_codes

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors() -> list[tuple[int, list[float]]]:
    """Vectors of eight components; many share one vector, and some share first components."""
    random = np.random.default_rng(11)
    rows = [(i, random.normal(size=8).round(1).tolist()) for i in range(500)]
    return rows + [(i, rows[3][1]) for i in range(500, 640)] + [(i, [*rows[7][1][:6], 0.1 * i, -0.5]) for i in range(640, 660)]


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(900, None), (901, [1.0, None] * 4), (902, [NAN] * 8), (903, [INF] * 8), (904, []), (905, [0.5] * 3)]
    rows = [(i, v, i % 3 if i % 7 else None, "old", -1) for i, v in vectors + odd]
    return spark.createDataFrame(rows, "vec_id long, vector array<double>, label int, code string, error int").repartition(5)


def test_trie_finds_the_nearest_entries():
    random = np.random.default_rng(2)
    for width, entries in [(1, 5), (3, 1), (4, 64), (7, 9)]:
        given = random.integers(-6, 6, (3000, width))
        codebook = random.integers(-6, 6, (entries, width))
        parts, number = vector_codes.distinct_parts(given)
        assert (parts[number] == given).all() and len(parts) == len(np.unique(given, axis=0))
        nearest, distance = vector_codes.nearest_entries(parts, codebook)
        expected = ((given[:, None] - codebook) ** 2).sum(axis=2)
        assert (nearest[number] == expected.argmin(axis=1)).all() and (distance[number] == expected.min(axis=1)).all()


def test_vector_codes_equal_brute_force(vectors, table):
    codebooks = vector_codes.train_codebooks(table, parts=4, entries=10, rounds=3)
    numbers = np.floor(256 * np.array([v for _, v in vectors])).astype(int).reshape(-1, 4, 2)
    expected = numbers[:10].transpose(1, 0, 2).copy()
    for last in (False, False, False, True):
        distances = ((numbers[:, :, None] - expected) ** 2).sum(axis=3)
        nearest = distances.argmin(axis=2)
        for part, entry in np.ndindex(*expected.shape[:2]):
            own = numbers[nearest[:, part] == entry, part]
            if len(own) and not last:
                expected[part, entry] = own.sum(axis=0) // len(own)
    assert (codebooks == expected).all()
    coded = vector_codes.encode_vectors(table, codebooks)
    assert coded.columns == ["vec_id", "vector", "label", "code", "error"]
    found = {r.vec_id: (r.code, r.error) for r in coded.collect()}
    codes = ["".join(f"{x:02x}" for x in row) for row in nearest]
    assert found == {i: (codes[n], distances[n].min(axis=1).sum()) for n, (i, _) in enumerate(vectors)}


def test_vector_codes_of_an_empty_table(table):
    codebooks = vector_codes.train_codebooks(table.limit(0))
    assert codebooks.size == 0 and vector_codes.encode_vectors(table.limit(0), codebooks).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.train_codebooks(table, parts=3)


def test_error_bounds_of_tiles_hold():
    random = np.random.default_rng(3)
    for length in (1, 8, 2500):
        left, right = random.normal(size=(40, length)), random.normal(size=(50, length)) * random.lognormal(size=(50, 1))
        estimate, error = tile_search.tile_bounds(tile_search.Rounded.of(left), tile_search.Rounded.of(right))
        assert (np.abs(left @ right.T - estimate) <= error).all()
        assert (error < 0.03 * np.linalg.norm(left, axis=1)[:, None] * np.linalg.norm(right, axis=1)).all()


def test_neighbours_equal_those_of_all_products(spark, vectors, table, monkeypatch):
    monkeypatch.setattr(tile_search, "SMALL_BLOCK", 200)
    monkeypatch.setattr(tile_search, "TILE", (16, 64))
    more = spark.createDataFrame([(0, [9.0] * 8), (5, vectors[5][1]), (None, [1.0] * 8), (980, [0.0] * 8)], "vec_id long, vector array<double>")
    given = table.select("vec_id", "vector").union(more)
    found = tile_search.nearest_neighbours(given, given.where("vec_id % 20 = 0"), top=7).collect()
    ids, matrix = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors])
    expected = set()
    for i in range(0, 660, 20):
        scores = (matrix * matrix[i]).sum(axis=1)
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:7]
        expected |= {(i, rank, int(j), float(scores[j])) for rank, j in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert tile_search.nearest_neighbours(given.limit(0), given).count() == 0
    few = tile_search.nearest_neighbours(given.where("vec_id IN (1, 2)"), given.where("vec_id = 1"))
    assert [(r.query_id, r.vec_id) for r in few.collect()] == [(1, 2)]


def ranked_by_all_scores(texts: list[tuple[int, str | None]], item: str, top: int) -> list[tuple[int, int, int]]:
    def terms(text: str | None) -> Counter:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))

    held = {i: terms(text) for i, text in texts}
    documents, length = sum(map(bool, held.values())), sum(sum(c.values()) for c in held.values())
    scores: Counter = Counter()
    for term, repeats in terms(item).items():
        holders = [i for i in held if term in held[i]]
        weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * len(holders) + 1)))
        for i in holders:
            penalty = 25 + 75 * sum(held[i].values()) * documents // length
            scores[i] += repeats * weight * (10**9 * held[i][term] // (1000 * held[i][term] + 8 * penalty))
    best = sorted((-score, i) for i, score in scores.items() if score > 0)[:top]
    return [(rank, i, -score) for rank, (score, i) in enumerate(best, 1)]


def test_ranked_documents_equal_brute_force(spark, documents, texts, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", 50)
    monkeypatch.setattr(ranked_search, "FIRST_DEPTH", 1)
    once = {i: text for i, text in texts if i is not None}
    many = [(i, " ".join(f"w{i * k % 11}" for k in range(i % 9))) for i in range(100, 700)]
    given = documents.dropDuplicates(["doc_id"]).select("doc_id", "text", "score").union(
        spark.createDataFrame([(*row, 0.0) for row in many], "doc_id long, text string, score double")
    )
    items = {1: "w1 W2, w2/w3", 2: texts[0][1][:200], 3: "w0", 4: "É é ü ONE", 5: "", 6: None, 7: "missing", None: "two x W5"}
    table = spark.createDataFrame([*items.items(), (3, "w0")], "item_id long, text string")
    found = ranked_search.rank_documents(given, table, top=6).collect()
    expected = {(item, *row) for item, text in items.items() for row in ranked_by_all_scores([*once.items(), *many], text or "", 6)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    monkeypatch.setattr(ranked_search, "GROUP_BYTES", 100)
    assert {tuple(r) for r in ranked_search.rank_documents(given, table, top=6).collect()} == expected
    assert ranked_search.rank_documents(given.limit(0), table).count() == 0
    assert ranked_search.rank_documents(given, table.limit(0)).count() == 0
