"""Landing checks and the laws of the current table and its history."""

from __future__ import annotations

import datetime as dt
import threading
import uuid

import pytest
from pyspark.sql import functions as F

from evmart.operators import registry
from evmart.plans import queries as q
from evmart.plans import vehicle_tables
from evmart.sources import landing
from evmart.sources.tables import read_raw_tables


@pytest.fixture()
def landed(spark, tmp_path) -> str:
    """An empty landing table."""
    table = "landed_" + uuid.uuid4().hex[:12]
    landing.create_landing_table(spark, table, str(tmp_path / "landed"))
    return table


def same_rows(left, right) -> bool:
    return left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_delivery_missing_a_column_is_rejected_before_writing(spark, sf0001, landed):
    records = read_raw_tables(spark, sf0001).registrations.drop("census_tract")
    with pytest.raises(landing.DeliveryRejected, match="census_tract"):
        landing.land_delivery(records, landed)
    assert spark.sql(f"SHOW PARTITIONS {landed}").count() == 0


def test_delivery_with_a_wrong_type_is_rejected(spark, sf0001, landed):
    records = read_raw_tables(spark, sf0001).registrations.withColumn("dol_vehicle_id", F.col("dol_vehicle_id").cast("string"))
    with pytest.raises(landing.DeliveryRejected, match="dol_vehicle_id"):
        landing.land_delivery(records, landed)


def test_landing_splits_every_row_and_is_idempotent(spark, sf0001, landed):
    records = read_raw_tables(spark, sf0001).registrations
    for _ in range(2):
        landing.land_delivery(records, landed)
        both = landing.landed_with_reasons(spark, landed)
        assert same_rows(both.select(records.columns), records)
    assert both.where("quarantined = (size(missing_fields) = 0)").count() == 0
    assert landing.read_landed(spark, landed).count() + landing.read_quarantine(spark, landed).count() == records.count()


def test_redelivery_replaces_its_month_on_both_sides(spark, sf0001, landed):
    records = read_raw_tables(spark, sf0001).registrations.where("state IS NOT NULL AND model_year IS NOT NULL")
    good = records.where("make IS NOT NULL AND model IS NOT NULL AND extract_month = '2025-06'").limit(4)
    bad = good.withColumn("make", F.lit(None).cast("string"))
    other = good.withColumn("extract_month", F.lit("2025-07"))
    no_month = good.withColumn("extract_month", F.lit(""))
    null_month = good.limit(1).withColumn("extract_month", F.lit(None).cast("string"))

    def stored() -> tuple[dict, dict]:
        tables = landing.read_landed(spark, landed), landing.read_quarantine(spark, landed)
        return tuple({r[0]: r[1] for r in t.groupBy("extract_month").count().collect()} for t in tables)

    landing.land_delivery(good.limit(3).union(bad.limit(1)).union(other).union(no_month).union(null_month), landed)
    others = {"2025-07": 4, "": 4, None: 1}
    assert stored() == ({"2025-06": 3} | others, {"2025-06": 1})
    landing.reload_month(good.limit(2), "2025-06", landed)
    assert stored() == ({"2025-06": 2} | others, {})
    landing.reload_month(bad, "2025-06", landed)
    assert stored() == (others, {"2025-06": 4})
    landing.reload_month(bad.limit(0), "2025-06", landed)
    assert stored() == (others, {})
    with pytest.raises(landing.DeliveryRejected, match="other months"):
        landing.reload_month(other, "2025-06", landed)


def folders(spark, table: str) -> dict[int, set[str]]:
    """The files of every vehicle partition."""
    files = spark.table(table).select(vehicle_tables.BUCKET, F.col("_metadata.file_path")).distinct()
    return {bucket: {r[1] for r in files.collect() if r[0] == bucket} for bucket in range(8)}


def test_merging_extracts_in_any_order_gives_the_current_table(spark, sf0001, tmp_path):
    records = read_raw_tables(spark, sf0001).registrations
    months = sorted(r[0] for r in records.select("extract_month").distinct().collect())
    groups = [months[2::3], months[0::3], months[1::3]]
    table = "current_" + uuid.uuid4().hex[:12]
    vehicle_tables.create_current_table(spark, table, str(tmp_path / "current"), buckets=8)
    for group in [*groups, groups[0]]:
        vehicle_tables.merge_current(records.where(F.col("extract_month").isin(group)), table)
    expected = registry.current_registrations(records)
    assert same_rows(vehicle_tables.read_current(spark, table), expected)
    before = folders(spark, table)
    one = records.limit(1).withColumn("extract_month", F.lit("2030-01"))
    vehicle_tables.merge_current(one, table)
    after = folders(spark, table)
    assert sum(before[bucket] != after[bucket] for bucket in before) == 1
    assert vehicle_tables.read_current(spark, table).where("extract_month = '2030-01'").count() == 1
    vehicle_tables.merge_current(records.limit(0), table)
    assert folders(spark, table) == after


def test_late_records_extend_the_history_to_that_of_all_records(spark, sf0001, tmp_path):
    records = read_raw_tables(spark, sf0001).registrations
    # one vehicle that moves away and back, with records of months in between landing last (made up)
    first = records.limit(1).drop("dol_vehicle_id", "extract_month", "ingested_at", "city")
    places = [("2024-01", "A"), ("2024-03", "A"), ("2024-09", "A"), ("2024-05", "B"), ("2024-02", "C"), ("2024-09", "C")]
    rows = [(-1, month, dt.datetime(2025, 1, n + 1), city) for n, (month, city) in enumerate(places)]
    moves = spark.createDataFrame(rows, "dol_vehicle_id long, extract_month string, ingested_at timestamp, city string")
    records = records.unionByName(moves.crossJoin(first))
    table = "history_" + uuid.uuid4().hex[:12]
    vehicle_tables.create_history_table(spark, table, str(tmp_path / "history"), buckets=8)
    late = F.col("ingested_at") >= F.lit(dt.datetime(2025, 1, 4))
    for delivery in (records.where(~late), records.where(late), records.where(late)):
        vehicle_tables.extend_history(delivery, table)
    history = vehicle_tables.read_history(spark, table)
    assert same_rows(history, registry.vehicle_move_history(records))
    moved = history.where("dol_vehicle_id = -1").orderBy("version").select("city", "valid_from").collect()
    assert [tuple(r) for r in moved] == [("A", "2024-01"), ("C", "2024-02"), ("A", "2024-03"), ("B", "2024-05"), ("A", "2024-09"), ("C", "2024-09")]


def test_registry_at_the_last_month_equals_the_current_table(spark, sf001):
    as_of = q.registry_as_of_month(spark, sf001, "2025-12")
    current = q.current_registration_upsert(spark, sf001).groupBy("state").agg(F.count(F.lit(1)).alias("vehicles"))
    assert as_of.exceptAll(current).count() == 0 and current.exceptAll(as_of).count() == 0


def test_new_vehicles_sum_to_distinct_vehicles(spark, sf001):
    total = q.monthly_new_registrations(spark, sf001).agg(F.sum("new_vehicles")).first()[0]
    assert total == read_raw_tables(spark, sf001).registrations.select("dol_vehicle_id").distinct().count()


def test_history_versions_change_address(spark, sf001):
    h = q.vehicle_move_history(spark, sf001)
    assert h.where("is_current").count() == h.select("dol_vehicle_id").distinct().count()
    assert h.where("valid_to IS NOT NULL AND valid_to < valid_from").count() == 0
