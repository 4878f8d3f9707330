"""Laws the tables must keep, checked on sf0.01."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from evmart.operators import accounting, cleaning, monthly, reports, states
from evmart.plans import jobs
from evmart.plans import queries as q
from evmart.sources.tables import read_raw_tables


def test_enrichment_keeps_every_cleaned_row_and_is_distinct(spark, sf001):
    city = jobs.city_table(read_raw_tables(spark, sf001))
    regs = q.registration_distinct(spark, sf001)
    left, right = regs.alias("r"), city.alias("c")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"c.{c}")) for c in regs.columns]
    condition = same[0]
    for term in same[1:]:
        condition = condition & term
    assert left.join(right, condition, "left_anti").count() == 0
    assert city.count() == city.distinct().count()
    assert city.where("state IS NULL OR model_year IS NULL OR manufacturer IS NULL OR model_name IS NULL").count() == 0


def test_reports_sum_to_the_enriched_rows(spark, sf001):
    city = jobs.city_table(read_raw_tables(spark, sf001))
    rows = city.count()
    assert reports.distribution_by_state(city).agg(F.sum("count")).first()[0] == rows
    assert reports.distribution_by_city(city).agg(F.sum("count")).first()[0] == rows
    assert reports.distribution_by_category_fuel(city).agg(F.sum("rows")).first()[0] == rows
    by_model = q.enrichment_counts_by_state_model(spark, sf001)
    assert by_model.agg(F.sum("rows")).first()[0] == rows


def test_null_filters_split_their_input(spark, sf001):
    records = read_raw_tables(spark, sf001).registrations
    kept = cleaning.filter_required(records, cleaning.REGISTRATION_REQUIRED).count()
    dropped = cleaning.filter_any_null(records, cleaning.REGISTRATION_REQUIRED).count()
    assert kept + dropped == records.count()


def test_county_rows_are_the_product_of_match_counts(spark, sf001):
    t = read_raw_tables(spark, sf001)
    log = cleaning.registration_log(t.registrations)
    share = states.state_population_share(t.population, t.codes)
    catalog = cleaning.vehicle_catalog(t.specs)
    s = share.where("code IS NOT NULL").groupBy(F.col("code").alias("state")).agg(F.count(F.lit(1)).alias("s"))
    c = catalog.groupBy(
        F.col("model_name").alias("model"), F.col("year").alias("model_year"), F.col("manufacturer").alias("make")
    ).agg(F.count(F.lit(1)).alias("c"))
    expected = (
        log.join(s, on="state", how="left").join(c, on=["model", "model_year", "make"], how="left")
        .agg(F.sum(F.coalesce(F.col("s"), F.lit(1)) * F.coalesce(F.col("c"), F.lit(1)))).first()[0]
    )
    assert jobs.county_table(t).count() == expected


def test_vehicle_shares_sum_to_one_hundred(spark, sf001):
    total = q.vehicle_vs_population_share(spark, sf001).agg(F.sum("vehicle_share")).first()[0]
    assert abs(total - 100.0) < 1e-9
    shares = q.cafv_eligibility_by_state(spark, sf001).groupBy("state").agg(F.sum("share_of_state").alias("s"))
    assert shares.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


def test_stock_follows_from_flows(spark, sf001):
    balance = q.state_fleet_balance(spark, sf001).cache()
    assert balance.where("opening_vehicles + new_vehicles + moved_in - moved_out <> closing_vehicles").count() == 0
    moves = balance.groupBy("extract_month").agg(F.sum("moved_in").alias("i"), F.sum("moved_out").alias("o"))
    assert moves.where("i <> o").count() == 0
    newest = balance.agg(F.max("extract_month")).first()[0]
    closing = balance.where(F.col("extract_month") == newest).agg(F.sum("closing_vehicles")).first()[0]
    assert closing == read_raw_tables(spark, sf001).registrations.select("dol_vehicle_id").distinct().count()


def test_a_month_delivered_twice_changes_no_drift(spark, sf001):
    records = read_raw_tables(spark, sf001).registrations
    newest = records.agg(F.max("extract_month")).first()[0]
    twice = records.unionByName(records.where(F.col("extract_month") == newest))

    def drifts(table):
        return {(r.extract_month, r.column_name): r.drift for r in monthly.extract_drift(table).collect()}

    once = drifts(records)
    assert drifts(twice) == pytest.approx(once)
    assert all(d is None or 0 <= d <= 1 + 1e-9 for d in once.values())


def test_missing_published_rows_end_the_run(spark, sf001):
    t = read_raw_tables(spark, sf001)
    share, catalog = states.state_population_share(t.population, t.codes), cleaning.vehicle_catalog(t.specs)
    short = jobs.city_table(t).where("state <> 'WA'")
    account = accounting.publish_account(t.registrations, share, catalog, short)
    assert [r.state for r in account.where("NOT balanced").collect()] == ["WA"]
    with pytest.raises(accounting.OutOfBalance, match="WA"):
        accounting.enforce_balance(account)
