"""Queries without a SQL statement: checked against exact answers, bounds or held-out data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from evmart.functions.text import fold_one
from evmart.operators.registry import CURRENT_REGISTRATIONS_SQL
from evmart.plans import queries as q
from tests.duckdb_compare import duckdb_rows


def test_distinct_vehicle_estimates_within_bounds(spark, sf001):
    est = {r["state"]: r["est_vehicles"] for r in q.approx_distinct_vehicles_by_state(spark, sf001).collect()}
    _, exact = duckdb_rows(
        sf001,
        "SELECT state, count(DISTINCT dol_vehicle_id) FROM ev_registrations WHERE state IS NOT NULL GROUP BY state",
    )
    assert set(est) == {s for s, _ in exact}
    for state, n in exact:
        assert abs(est[state] - n) <= max(0.05 * n, 2), (state, est[state], n)


def test_range_quantiles_within_rank_error(spark, sf001):
    got = {r["manufacturer"]: r for r in q.approx_range_quantiles_by_make(spark, sf001).collect()}
    _, rows = duckdb_rows(
        sf001,
        f"""SELECT lower(make), TRY_CAST(electric_range AS INTEGER) FROM ({CURRENT_REGISTRATIONS_SQL}) c
            WHERE regexp_full_match(electric_range, '[0-9]+') AND TRY_CAST(electric_range AS DECIMAL(38,0)) > 0""",
    )
    ranges = defaultdict(list)
    for make, r in rows:
        ranges[make].append(r)
    assert set(got) == set(ranges)
    for make, values in ranges.items():
        values.sort()
        n = len(values)
        assert got[make]["vehicles_with_range"] == n
        for qv, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[make][col]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (make, col, v)
            best = min(abs(p - qv * n) for p in positions)
            assert best <= 0.01 * n + 1, (make, col, v, best)


def test_top_cities_within_bounds(spark, sf001):
    got = {r["city"]: r["est_rows"] for r in q.approx_top_cities(spark, sf001).collect()}
    exact = Counter(r["city"] for r in q.registration_distinct(spark, sf001).select("city").collect())
    n = sum(exact.values())
    for city, c in exact.items():
        if c >= 0.003 * n:
            assert city in got
        if c < 0.002 * n:
            assert city not in got
    for city, e in got.items():
        assert abs(e - exact[city]) <= 0.0002 * n


def test_stratified_sample_per_state(spark, sf001):
    current = q.current_registration_upsert(spark, sf001)
    sample = q.stratified_sample_by_state(spark, sf001)
    rows = sample.collect()
    ids = [r["dol_vehicle_id"] for r in rows]
    assert len(ids) == len(set(ids))
    assert sample.subtract(current).count() == 0
    per_state = Counter(r["state"] for r in rows)
    sizes = Counter(r["state"] for r in current.where("state IS NOT NULL").select("state").collect())
    for state, n in sizes.items():
        k = per_state.get(state, 0)
        assert k >= 1, state
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1, (state, k, n)


def _lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_model_spelling_clusters_match_brute_force(spark, sf001):
    got = {(r["make"], r["model"]): r for r in q.model_spelling_clusters(spark, sf001).collect()}
    raw = Counter(
        (r["make"], r["model"])
        for r in q._records(spark, sf001).where("make IS NOT NULL AND model IS NOT NULL").select("make", "model").collect()
    )
    nodes = sorted({(fold_one(m), fold_one(d)) for m, d in raw})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if a[0] == b[0] and _lev(a[1], b[1]) <= 1:
                parent[find(a)] = find(b)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    assert set(got) == set(raw)
    for (make, model), rows in raw.items():
        node = (fold_one(make), fold_one(model))
        comp = members[find(node)]
        r = got[(make, model)]
        assert r["rows"] == rows
        assert r["cluster_make"] == node[0]
        assert r["cluster_model"] == min(m for _, m in comp)
        assert r["cluster_size"] == len(comp)


def test_type_classifier_holdout_accuracy(spark, sf001):
    rows = q.ev_type_classifier(spark, sf001).collect()
    labels = {"Battery Electric Vehicle (BEV)", "Plug-in Hybrid Electric Vehicle (PHEV)"}
    assert all(r["predicted_type"] in labels for r in rows)
    holdout = [r for r in rows if r["actual_type"] in labels]
    assert all(r["dol_vehicle_id"] % 10 == 0 for r in holdout)
    accuracy = sum(r["actual_type"] == r["predicted_type"] for r in holdout) / len(holdout)
    assert accuracy >= 0.95, accuracy
    current = q.current_registration_upsert(spark, sf001)
    expected = current.where(
        "electric_vehicle_type IS NULL OR electric_vehicle_type NOT IN "
        "('Battery Electric Vehicle (BEV)', 'Plug-in Hybrid Electric Vehicle (PHEV)') OR dol_vehicle_id % 10 = 0"
    ).count()
    assert len(rows) == expected


def test_range_imputation_holdout_error(spark, sf001):
    rows = q.electric_range_imputation(spark, sf001).collect()
    assert all(r["predicted_range"] >= 0 for r in rows)
    holdout = [r for r in rows if r["actual_range"] is not None]
    assert all(r["dol_vehicle_id"] % 10 == 0 for r in holdout)
    mae = sum(abs(r["actual_range"] - r["predicted_range"]) for r in holdout) / len(holdout)
    mean = sum(r["actual_range"] for r in holdout) / len(holdout)
    assert mae <= 0.15 * mean, (mae, mean)


def test_location_clusters_assign_each_located_vehicle_once(spark, sf001):
    rows = q.location_clusters(spark, sf001).collect()
    ids = [r["dol_vehicle_id"] for r in rows]
    assert len(ids) == len(set(ids))
    assert {r["cluster"] for r in rows} <= set(range(8))
    located = q.current_registration_upsert(spark, sf001).where(
        "vehicle_location RLIKE '^POINT \\\\([-+0-9.]+ [-+0-9.]+\\\\)$'"
    ).count()
    assert len(rows) == located
    # members sit closer to their own centre than the average distance to all centres
    centres = {r["cluster"]: (r["center_latitude"], r["center_longitude"]) for r in rows}
    own = np.mean([math.dist((r["latitude"], r["longitude"]), centres[r["cluster"]]) for r in rows])
    other = np.mean([math.dist((r["latitude"], r["longitude"]), c) for r in rows[:500] for c in centres.values()])
    assert own < other


def test_adoption_trend_matches_least_squares(spark, sf001):
    cum = q.cumulative_registrations_by_state(spark, sf001).collect()
    series = defaultdict(list)
    for r in cum:
        series[r["state"]].append((r["extract_month"], r["new_vehicles"]))
    got = defaultdict(dict)
    for r in q.adoption_trend_by_state(spark, sf001).collect():
        got[r["state"]][r["forecast_month"]] = (r["forecast"], r["slope"])
    assert set(got) == set(series)
    for state, pts in series.items():
        pts.sort()
        y = np.array([v for _, v in pts], dtype=float)
        t = np.arange(len(y), dtype=float)
        b, a = np.polyfit(t, y, 1) if len(y) > 1 else (0.0, y[0])
        assert len(got[state]) == 3
        for h, (month, (forecast, slope)) in enumerate(sorted(got[state].items())):
            assert slope == pytest.approx(b, abs=1e-6)
            assert forecast == pytest.approx(a + b * (len(y) + h), abs=1e-6)
        last = pts[-1][0]
        y0, m0 = int(last[:4]), int(last[5:])
        first = f"{y0 + m0 // 12}-{m0 % 12 + 1:02d}"
        assert sorted(got[state])[0] == first
