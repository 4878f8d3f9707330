"""Streaming jobs over a few hand-written extract files, stopped and restarted between files.

All records here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from evmart.operators.registry import current_registrations
from evmart.plans import vehicle_tables
from evmart.sources.tables import REGISTRATION_SCHEMA
from evmart.streaming import jobs as sj

BEV = "Battery Electric Vehicle (BEV)"


def _record(vid, state, month, landed, rng="0", make="ACME"):
    return ("V" + str(vid), "C", "CITY", state, "11111", "2020", make, "AERO", BEV, "Eligible", rng, "0", None,
            vid, None, None, None, month, landed)


# three deliveries in landing order; the second repeats a row exactly and lands a late row
FILES = [
    [_record(1, "AA", "2024-01", dt.datetime(2024, 2, 2)), _record(2, "AA", "2024-01", dt.datetime(2024, 2, 2, 1)),
     _record(3, "BB", "2024-01", dt.datetime(2024, 2, 3))],
    [_record(3, "BB", "2024-01", dt.datetime(2024, 2, 3)), _record(1, "BB", "2024-02", dt.datetime(2024, 3, 2)),
     _record(4, "AA", "2024-01", dt.datetime(2024, 3, 20)), _record(5, None, "2024-02", dt.datetime(2024, 3, 3))],
    [_record(2, "AA", "2024-03", dt.datetime(2024, 4, 2), rng="200"),
     _record(6, "AA", "2024-01", dt.datetime(2024, 4, 5))],
]


def _deliver(spark, source, k):
    spark.createDataFrame(FILES[k], REGISTRATION_SCHEMA).coalesce(1).write.mode("append").parquet(source)


def _run_with_restarts(spark, tmp_path, start):
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    os.makedirs(work, exist_ok=True)
    for k in range(len(FILES)):
        _deliver(spark, source, k)
        sj.run_until_idle(start(sj.registration_stream(spark, source, files_per_batch=1), work))
    return work


@pytest.fixture()
def new_table(spark, tmp_path):
    """Creates a stored table and returns its name."""

    def create(how) -> str:
        name = "t_" + uuid.uuid4().hex[:12]
        how(spark, name, str(tmp_path / name))
        return name

    return create


def test_dedup_ingest_writes_each_distinct_row_once(spark, tmp_path, new_table):
    seen = new_table(sj.create_seen_table)
    work = _run_with_restarts(spark, tmp_path, lambda s, w: [sj.dedup_ingest(s, f"{w}/out", seen, f"{w}/ckpt")])
    out = sj.read_stream_output(spark, f"{work}/out")
    assert out.count() == 8 == out.distinct().count()


def test_a_batch_written_again_repeats_nothing(spark, tmp_path, new_table):
    seen, out = new_table(sj.create_seen_table), str(tmp_path / "out")
    write = sj._new_rows_sink(out, seen)
    keyed = [spark.createDataFrame(rows, REGISTRATION_SCHEMA).select("*", *sj._record_key()) for rows in FILES]
    for batch_id in (0, 0, 1, 1, 2, 2):
        write(keyed[batch_id], batch_id)
    rows = sj.read_stream_output(spark, out)
    assert rows.count() == 8 == rows.distinct().count() == spark.table(seen).count()


def test_where_a_record_has_nulls_tells_it_apart(spark):
    a, b = _record(1, None, "2024-01", None), list(_record(1, "X", "2024-01", None))
    a = list(a)
    a[1], a[2], b[1], b[2], b[3] = "X", None, None, "X", None
    keys = spark.createDataFrame([a, b], REGISTRATION_SCHEMA).select(*sj._record_key()).collect()
    assert keys[0][0] != keys[1][0] and keys[0][1] != keys[1][1]


def test_records_out_of_order_are_neither_lost_nor_repeated(spark, tmp_path, new_table):
    seen, alerted = new_table(sj.create_seen_table), new_table(sj.create_seen_table)
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    for k in (2, 1, 0):
        _deliver(spark, source, k)
        stream = sj.registration_stream(spark, source, files_per_batch=1)
        sj.run_until_idle([sj.dedup_ingest(stream, f"{work}/rows", seen, f"{work}/c1"),
                           sj.late_row_alerts(stream, f"{work}/late", alerted, f"{work}/c2"),
                           sj.monthly_counts_with_lateness(stream, f"{work}/months", f"{work}/c3")])
    rows = sj.read_stream_output(spark, f"{work}/rows")
    assert rows.count() == 8 == rows.distinct().count()
    late = sj.read_stream_output(spark, f"{work}/late", sj.ALERT_SCHEMA).collect()
    assert sorted(r["dol_vehicle_id"] for r in late) == [4, 6]
    months = sj.read_monthly_counts(spark, f"{work}/months").collect()
    assert sum(r["accepted_rows"] + r["dropped_rows"] for r in months) == sum(map(len, FILES))


def test_state_counts_survive_restarts(spark, tmp_path):
    work = _run_with_restarts(spark, tmp_path, lambda s, w: sj.state_counts(s, f"{w}/out", f"{w}/ckpt"))
    got = {r["state"]: (r["records"], r["vehicles"]) for r in sj.read_state_counts(spark, f"{work}/out").collect()}
    assert got == {"AA": (5, 4), "BB": (3, 2)}


def test_late_alerts_once_per_distinct_late_row(spark, tmp_path, new_table):
    seen = new_table(sj.create_seen_table)
    work = _run_with_restarts(spark, tmp_path, lambda s, w: [sj.late_row_alerts(s, f"{w}/out", seen, f"{w}/ckpt")])
    got = sorted((r["dol_vehicle_id"], r["extract_month"]) for r in
                 sj.read_stream_output(spark, f"{work}/out", sj.ALERT_SCHEMA).collect())
    assert got == [(4, "2024-01"), (6, "2024-01")]


def test_month_counts_accept_within_thirty_days(spark, tmp_path):
    work = _run_with_restarts(
        spark, tmp_path, lambda s, w: [sj.monthly_counts_with_lateness(s, f"{w}/out", f"{w}/ckpt")]
    )
    got = {r["extract_month"]: (r["accepted_rows"], r["dropped_rows"])
           for r in sj.read_monthly_counts(spark, f"{work}/out").collect()}
    # 2024-01 closes on Feb 1; its grace ends Mar 2: the Mar 20 and Apr 5 rows are dropped
    assert got == {"2024-01": (4, 2), "2024-02": (2, 0), "2024-03": (1, 0)}
    # the stream has passed the grace of the first two months, and reports each once
    assert sorted(map(tuple, sj.read_final_counts(spark, f"{work}/out").collect())) == [("2024-01", 4), ("2024-02", 2)]


def test_current_table_keeps_the_newest_extract(spark, tmp_path, new_table):
    table = new_table(vehicle_tables.create_current_table)
    _run_with_restarts(spark, tmp_path, lambda s, w: [sj.current_registrations_stream(s, table, f"{w}/ckpt")])
    current = vehicle_tables.read_current(spark, table)
    assert {r["dol_vehicle_id"]: (r["state"], r["extract_month"]) for r in current.collect()} == {
        1: ("BB", "2024-02"), 2: ("AA", "2024-03"), 3: ("BB", "2024-01"), 4: ("AA", "2024-01"), 5: (None, "2024-02"), 6: ("AA", "2024-01")
    }
    # different records of one landing: the stream keeps the same one as the batch job
    landed = dt.datetime(2024, 4, 6)
    tied = [_record(7, state, "2024-03", landed, rng) for state, rng in (("OR", "90"), ("WA", "80"), (None, "95"))]
    every = spark.createDataFrame([r for rows in FILES for r in rows] + tied, REGISTRATION_SCHEMA)
    for record in tied:
        vehicle_tables.merge_current(spark.createDataFrame([record], REGISTRATION_SCHEMA), table)
    current = vehicle_tables.read_current(spark, table)
    expected = current_registrations(every)
    assert current.exceptAll(expected).count() == 0 and expected.exceptAll(current).count() == 0


def test_ingest_lands_valid_rows_and_quarantines_the_rest(spark, tmp_path):
    work = _run_with_restarts(
        spark, tmp_path, lambda s, w: sj.ingest_registrations(s, f"{w}/landed", f"{w}/quarantine", f"{w}/ckpt")
    )
    landed = sj.read_stream_output(spark, f"{work}/landed")
    assert landed.count() == 8
    quarantined = spark.read.parquet(f"{work}/quarantine")
    assert [r["missing_fields"] for r in quarantined.collect()] == [["state"]]
    assert landed.where(F.col("state").isNull()).count() == 0
