"""Physical plans: pushdown, pruning, broadcast joins, no Python evaluation in the hot path."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import functions as F

from evmart.operators.registry import current_registrations
from evmart.plans import jobs
from evmart.plans import queries as q
from evmart.plans import vehicle_tables
from evmart.sources.tables import read_raw_tables
from evmart.streaming import jobs as sj


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scan_prunes_columns_and_pushes_null_filters(spark, sf001):
    text = formatted(q.registration_distinct(spark, sf001))
    assert "PushedFilters: [IsNotNull(state), IsNotNull(model_year), IsNotNull(make), IsNotNull(model)]" in text
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "vehicle_location" not in read_schema and "electric_utility" not in read_schema


def test_enrichment_broadcasts_dimensions_and_stays_in_the_jvm(spark, sf001):
    df = jobs.city_table(read_raw_tables(spark, sf001))
    df.collect()
    text = formatted(df)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_single_state_slice_reads_one_partition(spark, sf001, tmp_path):
    out = str(tmp_path / "city")
    jobs.city_enrichment_job(spark, read_raw_tables(spark, sf001), out)
    one_state = jobs.read_state_slice(spark, out, "FI")
    assert one_state.count() > 0
    filters = [line for line in formatted(one_state).splitlines() if line.startswith("PartitionFilters")]
    assert len(filters) == 1 and "state#" in filters[0] and "FI" in filters[0]
    # nothing is left to filter after the scan
    assert "Filter (" not in formatted(one_state)


def test_current_table_needs_one_shuffle_after_a_map_side_limit(spark, sf001):
    text = formatted(current_registrations(read_raw_tables(spark, sf001).registrations))
    tree = text.split("\n\n")[0]
    assert tree.count("Exchange") == 1
    assert "hashpartitioning(dol_vehicle_id" in text
    # the newest record per vehicle is kept before the shuffle as well as after it
    assert tree.count("WindowGroupLimit") == 2


def test_reports_aggregate_partially_before_the_shuffle(spark, sf001):
    text = formatted(q.county_distribution(spark, sf001))
    assert "partial_count" in text


def test_city_publish_rebalances_narrow_rows_before_the_joins(spark, sf001):
    text = formatted(jobs.city_table(read_raw_tables(spark, sf001), clustered_by_state=True))
    tree = text.split("\n\n")[0].splitlines()
    joins = [n for n, line in enumerate(tree) if "BroadcastHashJoin LeftOuter" in line]
    shuffles = [n for n, line in enumerate(tree) if "Exchange (" in line and "Broadcast" not in line]
    assert len(joins) == 2
    # no shuffle above the enrichment joins: the write reuses the rebalance below them
    assert min(shuffles) > max(joins)
    assert "hashpartitioning(state#" in text and "REBALANCE_PARTITIONS_BY_COL" in text


def _lines(df, *operators: str) -> list[int]:
    tree = formatted(df).split("\n\n")[0].splitlines()
    return [n for n, line in enumerate(tree) if any(f"{name} (" in line or f"{name} Inner" in line for name in operators)]


def test_copies_are_counted_after_the_one_shuffle(spark, sf001):
    report = q.duplicate_registration_report(spark, sf001)
    [shuffle] = _lines(report, "Exchange")
    assert max(_lines(report, "HashAggregate")) < shuffle


def test_sample_is_cut_before_whole_records_are_compared(spark, sf001):
    sample = q.stratified_sample_by_state(spark, sf001)
    assert min(_lines(sample, "Window")) < min(_lines(sample, "BroadcastHashJoin", "SortMergeJoin"))


def test_a_merge_shuffles_only_the_new_records(spark, sf001, tmp_path, monkeypatch):
    records = read_raw_tables(spark, sf001).registrations
    table = "current_" + uuid.uuid4().hex[:12]
    vehicle_tables.create_current_table(spark, table, str(tmp_path / "current"), buckets=4)
    plans, replace = [], vehicle_tables.replace_clustered_partitions

    def write(df, table):
        plans.append(formatted(df))
        replace(df, table)

    monkeypatch.setattr(vehicle_tables, "replace_clustered_partitions", write)
    for older in (True, False):
        vehicle_tables.merge_current(records.where((F.col("extract_month") < "2025-06") == older), table)
    for plan in plans:
        # they meet the stored ones in files of the same clusters
        assert re.findall(r"\) Exchange\n.*\nArguments: (.*)", plan) == []


def test_repeats_and_earlier_records_leave_by_one_shuffle(spark, sf001):
    rows = read_raw_tables(spark, sf001).registrations.select("*", *sj._record_key())
    text = formatted(sj._unseen(rows, rows.hint("merge")))
    inputs = re.findall(r"\) Exchange\nInput \[(\d+)\]", text)
    # the rows once, and the two columns of the earlier keys
    assert sorted(map(int, inputs)) == [2, len(rows.columns)]
