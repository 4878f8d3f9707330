"""Hand-written rows: exact expected results, failure paths of the gate, number parsing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from evmart.functions import parse_int32, round_one_decimal
from evmart.plans import queries as q
from evmart.sources.files import read_partitioned, write_partitioned
from tests.edge_tables import write_edge_tables


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory) -> str:
    return write_edge_tables(spark, str(tmp_path_factory.mktemp("edge")))


def test_cleaned_row_counts(spark, edge):
    assert q.vehicle_catalog_clean(spark, edge).count() == 3
    assert q.registration_log_clean(spark, edge).count() == 6
    assert q.registration_distinct(spark, edge).count() == 5


def test_state_share_rounds_half_even_on_binary_value(spark, edge):
    rows = {tuple(r) for r in q.state_population_share(spark, edge).collect()}
    assert rows == {("AA", 1200, 60.0), ("BB", 745, 37.2), ("GG", 3, 0.1), (None, 52, 2.6)}
    text = {r["code"]: r["ratio_text"] for r in q.state_ratio_text(spark, edge).collect()}
    assert text == {"AA": "60.0", "BB": "37.2", "GG": "0.1", None: "2.6"}


def test_county_table_keeps_repeats_and_fans_out(spark, edge):
    rows = q.county_enrichment_job(spark, edge).collect()
    assert len(rows) == 8
    assert sum(r["model_name"] is None for r in rows) == 2


def test_city_table_is_distinct_and_keeps_misses(spark, edge):
    df = q.city_enrichment_job(spark, edge)
    rows = df.collect()
    assert len(rows) == 6 == df.distinct().count()
    assert sum(r["ratio"] is None for r in rows) == 1


def test_reports(spark, edge):
    state = {tuple(r) for r in q.state_distribution_export(spark, edge).collect()}
    assert state == {("AA", 60.0, 3), ("BB", 37.2, 2), ("ZZ", None, 1)}
    city = {tuple(r) for r in q.city_distribution_export(spark, edge).collect()}
    assert city == {("ASTON", 3), ("BRILL", 2), (None, 1)}
    top = [tuple(r) for r in q.top_cities_preview(spark, edge).collect()]
    assert top == [(1, "ASTON", 3), (2, "BRILL", 2), (3, None, 1)]


def test_report_order_is_largest_first(spark, sf001):
    counts = [r["count"] for r in q.state_distribution_export(spark, sf001).collect()]
    assert counts == sorted(counts, reverse=True)
    counts = [r["count"] for r in q.city_distribution_export(spark, sf001).collect()]
    assert counts == sorted(counts, reverse=True)


def test_integer_parsing_cases(spark):
    cases = ["12", " 12 ", "12.7", "-12.7", "+5", "1,200", "1e3", "x", "3000000000", "", None]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r[0] for r in df.select(parse_int32(F.col("t"))).collect()]
    assert got == [12, 12, 12, -12, 5, None, None, None, None, None, None]


def test_rounding_ties_follow_the_binary_value(spark):
    df = spark.createDataFrame([(x,) for x in [0.15, 0.25, 0.45, 37.25, 2.675]], "x double")
    got = [r[0] for r in df.select(round_one_decimal(F.col("x"))).collect()]
    assert got == [round(x, 1) for x in [0.15, 0.25, 0.45, 37.25, 2.675]]


def test_csv_export_round_trip_keeps_values_exactly(spark, tmp_path):
    from evmart.sources.files import csv_export, read_csv_export

    # made-up city names with edge spaces, a quote, a comma, a line break and decomposed accents
    cities = [" LEAD", "TRAIL ", 'QUO"TE', "A,B", "LINE\nBREAK", "ETHÓRR", "", None]
    df = spark.createDataFrame([(c, i) for i, c in enumerate(cities)], "city string, count bigint")
    out = str(tmp_path / "report")
    csv_export(df.orderBy("count"), out)
    back = [tuple(r) for r in read_csv_export(spark, out, "city string, count bigint").orderBy("count").collect()]
    assert back[:6] == [(c, i) for i, c in enumerate(cities[:6])]
    assert back[7] == (None, 7)


def test_partitioned_write_keeps_every_text_apart(spark, tmp_path):
    # made-up state texts: empty, missing, and such that look like Spark's folder for NULL
    states = ["WA", "", None, "_", "__", "_WA", "__HIVE_DEFAULT_PARTITION__", "a=b/c", " ", "01"]
    df = spark.createDataFrame([(s, i) for i, s in enumerate(states)], "state string, n int")
    out = str(tmp_path / "by_state")
    for _ in range(2):
        write_partitioned(df, out, "state", dynamic=True)
        back = read_partitioned(spark, out, ["state", "n"], "n int, state string", "state")
        assert sorted(back.collect(), key=lambda r: r["n"]) == df.collect()
    assert back.where("state = ''").count() == back.where("state IS NULL").count() == 1


def test_command_line_lists_and_runs_analyses(spark, edge, capsys):
    from evmart.__main__ import analyses, main

    assert {"top_models_per_state", "city_enrichment_job", "place_rollup"} <= set(analyses())
    assert main(["queries"]) == 0
    assert main(["run", "distribution_by_model_year", edge, "--show", "5"]) == 0
    assert "model_year" in capsys.readouterr().out
