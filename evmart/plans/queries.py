"""One entry point per analysis: ``fn(spark, folder) -> DataFrame``.

Each function opens the raw tables stored under ``folder`` (one Parquet
dataset per table) and returns its result as a lazy DataFrame.  Jobs that
publish data write under the shared folder named by ``spark.checkpoint.dir``
and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evmart.operators import accounting, approx, audit, enrich, fleet, learn, monthly, registry, reports, spelling, states
from evmart.operators.cleaning import (
    REGISTRATION_REQUIRED,
    filter_any_null as filter_any_null_rows,
    registration_distinct as clean_distinct,
    registration_log as clean_log,
    vehicle_catalog as clean_catalog,
)
from evmart.plans import jobs, vehicle_tables
from evmart.session import scratch_path
from evmart.sources import landing
from evmart.sources.files import csv_export, read_csv_export
from evmart.sources.tables import read_raw_tables


# --- cleaning and the state dimension ---------------------------------------------------


def vehicle_catalog_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog entries with model, year and manufacturer, keys lower-cased, repeats removed."""
    return clean_catalog(read_raw_tables(spark, folder).specs)


def registration_log_clean(spark: SparkSession, folder: str) -> DataFrame:
    """County-level registration log: required fields present, make and model lower-cased, repeats kept."""
    return clean_log(read_raw_tables(spark, folder).registrations)


def registration_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """City-level registrations: required fields present, make and model lower-cased, repeats removed."""
    return clean_distinct(read_raw_tables(spark, folder).registrations)


def state_population_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's code, parsed population and percentage of the national total."""
    t = read_raw_tables(spark, folder)
    return states.state_population_share(t.population, t.codes)


def state_ratio_text(spark: SparkSession, folder: str) -> DataFrame:
    """The population share as text with exactly one decimal."""
    return states.state_ratio_text(state_population_share(spark, folder))


def population_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How each raw population estimate reads as an integer, and whether it parsed."""
    return states.population_parse_audit(read_raw_tables(spark, folder).population)


def state_code_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """State names present in the population table, the code table, or both."""
    t = read_raw_tables(spark, folder)
    return states.state_code_coverage(t.population, t.codes)


# --- enrichment jobs and their reports --------------------------------------------------


def county_enrichment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the county-level enriched table by state and return it as stored."""
    return jobs.county_enrichment_job(
        spark, read_raw_tables(spark, folder), scratch_path(spark, "county-enriched")
    )


def city_enrichment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the city-level enriched table by state, export both reports, return the table as stored."""
    return jobs.city_enrichment_job(
        spark,
        read_raw_tables(spark, folder),
        scratch_path(spark, "city-enriched"),
        scratch_path(spark, "state-report"),
        scratch_path(spark, "city-report"),
    )


def _fresh_table_name(spark: SparkSession) -> str:
    """A new name for a catalog table of one run."""
    return "vehicle_analytics_" + scratch_path(spark, "t").rsplit("-", 1)[1]


def _published_city(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    uri = scratch_path(spark, "city-enriched")
    return uri, jobs.city_enrichment_job(spark, read_raw_tables(spark, folder), uri)


def quality_gate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the city-level table, then gate what was stored; raises when the gate fails."""
    uri, _ = _published_city(spark, folder)
    return jobs.quality_gate_job(spark, uri)


def publish_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, then account for every raw record per state; raises when a state's figures don't add up."""
    _, published = _published_city(spark, folder)
    t = read_raw_tables(spark, folder)
    share = states.state_population_share(t.population, t.codes)
    account = accounting.publish_account(t.registrations, share, clean_catalog(t.specs), published)
    return accounting.enforce_balance(account.checkpoint())


def vehicle_master_publish(spark: SparkSession, folder: str) -> DataFrame:
    """One enriched row per vehicle with its nearest catalog specification, published by state and gated."""
    return jobs.vehicle_master_job(spark, read_raw_tables(spark, folder), scratch_path(spark, "vehicle-master"))


def state_distribution_export(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows per (state, share), largest first, exported as header-less CSV and read back."""
    _, published = _published_city(spark, folder)
    report = reports.distribution_by_state(published)
    uri = scratch_path(spark, "state-report")
    csv_export(report, uri)
    return read_csv_export(spark, uri, "state string, ratio double, count bigint").orderBy(F.desc("count"))


def city_distribution_export(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows per city, largest first, exported as header-less CSV and read back."""
    _, published = _published_city(spark, folder)
    report = reports.distribution_by_city(published)
    uri = scratch_path(spark, "city-report")
    csv_export(report, uri)
    return read_csv_export(spark, uri, "city string, count bigint").orderBy(F.desc("count"))


def county_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """County-level enriched rows per (state, county), fan-out included."""
    return reports.county_distribution(jobs.county_table(read_raw_tables(spark, folder)))


def enrichment_counts_by_state_model(spark: SparkSession, folder: str) -> DataFrame:
    """City-level enriched rows per (state, manufacturer, model), from join multiplicities."""
    t = read_raw_tables(spark, folder)
    return reports.enrichment_counts(
        clean_distinct(t.registrations),
        states.state_population_share(t.population, t.codes),
        clean_catalog(t.specs),
        ["state", "manufacturer", "model_name"],
    )


def top_cities_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty largest cities of the city report, with their position."""
    city_report = reports.group_count(jobs.city_table(read_raw_tables(spark, folder)), ["city"])
    return reports.top_cities_preview(city_report)


def core_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """County-level enriched rows with a NULL state, model_name or manufacturer."""
    county = jobs.county_table(read_raw_tables(spark, folder))
    return filter_any_null_rows(county, ["state", "model_name", "manufacturer"])


def vehicle_vs_population_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's share of enriched rows beside its share of people."""
    city = jobs.city_table(read_raw_tables(spark, folder))
    return reports.vehicle_vs_population_share(reports.group_count(city, ["state", "ratio"]))


def distribution_by_category_fuel(spark: SparkSession, folder: str) -> DataFrame:
    """City-level enriched rows per catalog category and fuel."""
    return reports.distribution_by_category_fuel(jobs.city_table(read_raw_tables(spark, folder)))


def distribution_by_model_year(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct registrations per model year and vehicle type, values as given."""
    return reports.distribution_by_model_year(registration_distinct(spark, folder))


def top_models_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """The five most registered models per state, ties at the cut kept."""
    return reports.top_models_per_state(registration_distinct(spark, folder))


def city_rank_within_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every city's rank in its state and its share of the state's registrations."""
    return reports.city_rank_within_state(registration_distinct(spark, folder))


def catalog_fanout_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog keys with several specifications and the enriched rows they add."""
    t = read_raw_tables(spark, folder)
    return reports.catalog_fanout_keys(clean_catalog(t.specs), clean_distinct(t.registrations))


def unmatched_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Registration keys with no catalog entry, and their row counts."""
    t = read_raw_tables(spark, folder)
    return reports.unmatched_registrations(clean_distinct(t.registrations), clean_catalog(t.specs))


def catalog_coverage_by_make(spark: SparkSession, folder: str) -> DataFrame:
    """Per manufacturer, registrations that find at least one catalog entry."""
    t = read_raw_tables(spark, folder)
    return reports.catalog_coverage_by_make(clean_distinct(t.registrations), clean_catalog(t.specs))


def unmatched_state_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Registration state values without a population share, and the rows they affect."""
    t = read_raw_tables(spark, folder)
    share = states.state_population_share(t.population, t.codes)
    return reports.unmatched_state_codes(clean_distinct(t.registrations), share, t.codes)


def single_state_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the busiest state, read from its partition alone."""
    uri, published = _published_city(spark, folder)
    busiest = (
        published.groupBy("state").count().orderBy(F.col("count").desc(), F.col("state")).first()
    )
    return jobs.read_state_slice(spark, uri, busiest["state"])



# --- the registry over time -------------------------------------------------------------

AS_OF_MONTH = "2024-12"


def _records(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Registration records; with ``columns``, only these and what orders a vehicle's records."""
    records = read_raw_tables(spark, folder).registrations
    return records.select(*registry.ORDER_COLUMNS, *columns) if columns else records


def _current(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return registry.current_registrations(_records(spark, folder, *columns))


def _older_and_newest(records: DataFrame) -> list[DataFrame]:
    """The records as two deliveries: all earlier extracts, then the newest one."""
    newest = F.col("extract_month").eqNullSafe(F.lit(records.agg(F.max("extract_month")).first()[0]))
    return [records.where(~newest), records.where(newest)]


def state_fleet_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's vehicle stock month by month: opening, new, moved in and out, closing."""
    return monthly.state_fleet_balance(_records(spark, folder, "state"))


def extract_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each column's values moved from one monthly extract to the next."""
    return monthly.extract_drift(_records(spark, folder))


def current_registration_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """One row per vehicle, from a stored table of earlier extracts into which the newest one is merged."""
    table, records = _fresh_table_name(spark), _records(spark, folder)
    buckets = vehicle_tables.buckets_for(records.count())
    vehicle_tables.create_current_table(spark, table, scratch_path(spark, "current"), buckets)
    for delivery in _older_and_newest(records):
        vehicle_tables.merge_current(delivery, table)
    return vehicle_tables.read_current(spark, table)


def registry_as_of_month(spark: SparkSession, folder: str, month: str = AS_OF_MONTH) -> DataFrame:
    """Vehicles per state as the registry stood at the end of an extract month."""
    as_of = registry.registry_as_of(_records(spark, folder, "state"), month)
    return as_of.groupBy("state").agg(F.count(F.lit(1)).alias("vehicles"))


def monthly_new_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles first appearing in each extract month, per state."""
    return registry.monthly_new_registrations(_records(spark, folder, "state"))


def cumulative_registrations_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's new vehicles per month, zero months included, with running totals."""
    return registry.cumulative_registrations_by_state(_records(spark, folder, "state"))


def month_over_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    """New vehicles per month against the calendar month before."""
    return registry.month_over_month_growth(_records(spark, folder, "state"))


def vehicle_move_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dated addresses per vehicle, from a stored history that the newest extract extends."""
    table, records = _fresh_table_name(spark), _records(spark, folder)
    buckets = vehicle_tables.buckets_for(records.count())
    vehicle_tables.create_history_table(spark, table, scratch_path(spark, "history"), buckets)
    for delivery in _older_and_newest(records):
        vehicle_tables.extend_history(delivery, table)
    return vehicle_tables.read_history(spark, table)


def interstate_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between states from one address version to the next."""
    return registry.interstate_moves(registry.vehicle_move_history(_records(spark, folder)))


def range_research_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles whose unknown range ('0') was later filled in by a newer extract."""
    return registry.range_research_updates(_records(spark, folder, "electric_range"))


def late_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract month: rows, rows landing over a week late, the worst delay."""
    return registry.late_row_report(_records(spark, folder))


# --- the current fleet ------------------------------------------------------------------


def ev_per_capita_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current vehicles per state and per 100,000 residents."""
    t = read_raw_tables(spark, folder)
    share = states.state_population_share(t.population, t.codes)
    return fleet.ev_per_capita_by_state(_current(spark, folder, "state"), share)


def distribution_by_make_model(spark: SparkSession, folder: str) -> DataFrame:
    """Current vehicles per manufacturer and model, with their share of all."""
    return fleet.distribution_by_make_model(_current(spark, folder, "make", "model"))


def ev_type_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Battery, plug-in hybrid and other current vehicles per state, with the battery share."""
    return fleet.ev_type_by_state(_current(spark, folder, "state", "electric_vehicle_type"))


def place_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Current vehicles overall, per state, per county and per city in one rollup."""
    return fleet.place_rollup(_current(spark, folder, "state", "county", "city"))


def registrations_by_utility(spark: SparkSession, folder: str) -> DataFrame:
    """Current vehicles served by each utility, and those it serves alone."""
    return fleet.registrations_by_utility(_current(spark, folder, "electric_utility"))


def legislative_district_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current vehicles per state and legislative district, with battery vehicles."""
    return fleet.legislative_district_counts(_current(spark, folder, "state", "legislative_district", "electric_vehicle_type"))


def postal_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current vehicles and distinct cities per state and postal code."""
    return fleet.postal_code_counts(_current(spark, folder, "state", "postal_code", "city"))


def county_location_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box and mean position of located current vehicles per state and county."""
    return fleet.county_location_extent(_current(spark, folder, "state", "county", "vehicle_location"))


def electric_range_by_make(spark: SparkSession, folder: str) -> DataFrame:
    """Known electric range of current vehicles per manufacturer and type."""
    return fleet.electric_range_by_make(_current(spark, folder, "make", "electric_vehicle_type", "electric_range"))


def msrp_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Known list prices of current vehicles per manufacturer and model, with the median."""
    return fleet.msrp_by_model(_current(spark, folder, "make", "model", "base_msrp"))


def cafv_eligibility_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current vehicles per state and eligibility status, with the share of the state."""
    return fleet.cafv_eligibility_by_state(_current(spark, folder, "state", "cafv_eligibility"))


# --- audits -----------------------------------------------------------------------------


def duplicate_registration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows delivered more than once, with their number of copies."""
    return audit.duplicate_registration_report(_records(spark, folder))


def vin_prefix_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """VIN prefixes shared by different vehicles."""
    return audit.vin_prefix_collisions(_records(spark, folder))


def field_validity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and malformed values per column of the raw extract."""
    t = read_raw_tables(spark, folder)
    return audit.field_validity_audit(t.registrations, t.codes)


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw make and model spellings that fold to the same text."""
    return audit.spelling_variants(_records(spark, folder))


def location_state_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Current vehicles located strictly nearer another state's reference point than their own."""
    t = read_raw_tables(spark, folder)
    return audit.location_state_mismatch(_current(spark, folder, "state", "vehicle_location"), t.population, t.codes)


# --- estimates, samples and learned models --------------------------------------------------


def approx_distinct_vehicles_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct vehicles per state (HyperLogLog++)."""
    return approx.approx_distinct_vehicles_by_state(_records(spark, folder))


def approx_range_quantiles_by_make(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile of known range per manufacturer."""
    return approx.approx_range_quantiles_by_make(_current(spark, folder, "make", "electric_range"))


def approx_top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Cities holding at least a quarter of one percent of distinct registrations."""
    return approx.approx_top_cities(registration_distinct(spark, folder))


def stratified_sample_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """About one percent of each state's current vehicles, at least one per state."""
    return approx.stratified_sample_by_state(_records(spark, folder))


def model_spelling_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Model spellings of one make chained by single-character edits into clusters."""
    return spelling.model_spelling_clusters(_records(spark, folder))


def catalog_match_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Closest catalog keys (edit distance up to 2) for unmatched registration keys."""
    t = read_raw_tables(spark, folder)
    catalog = clean_catalog(t.specs)
    unmatched = reports.unmatched_registrations(clean_distinct(t.registrations), catalog)
    return spelling.catalog_match_suggestions(unmatched, catalog)


def ev_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted vehicle type for unlabelled and held-out current vehicles."""
    return learn.ev_type_classifier(
        _current(spark, folder, "make", "model", "model_year", "electric_vehicle_type")
    )


def electric_range_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated electric range for never-researched and held-out current vehicles."""
    return learn.electric_range_imputation(
        _current(spark, folder, "make", "model", "model_year", "electric_vehicle_type", "electric_range")
    )


def location_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each located current vehicle's geographic cluster and the cluster centre."""
    return learn.location_clusters(_current(spark, folder, "state", "vehicle_location"))


def adoption_trend_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Straight-line trend of each state's monthly new vehicles, three months ahead."""
    return learn.adoption_trend_by_state(registry.cumulative_registrations_by_state(_records(spark, folder, "state")))


# --- landing ------------------------------------------------------------------------------


def raw_registration_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the whole extract table, then return landed and quarantined rows together."""
    table = _fresh_table_name(spark)
    landing.create_landing_table(spark, table, scratch_path(spark, "landed"))
    landing.land_delivery(_records(spark, folder), table)
    return landing.landed_with_reasons(spark, table)


# --- building blocks, each over the whole raw tables --------------------------------------


def filter_any_null(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations missing a required field: the complement of the cleaning filter."""
    return filter_any_null_rows(_records(spark, folder), REGISTRATION_REQUIRED)


def join_state_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Population rows with their parsed population and two-letter code."""
    t = read_raw_tables(spark, folder)
    return states.join_state_codes(t.population, t.codes)


def join_state_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned county-level registrations with their state's population and share."""
    t = read_raw_tables(spark, folder)
    return enrich.join_state_share(clean_log(t.registrations), states.state_population_share(t.population, t.codes))


def join_catalog_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct registrations with every catalog specification of their key."""
    t = read_raw_tables(spark, folder)
    return enrich.join_catalog(clean_distinct(t.registrations), clean_catalog(t.specs))


def global_sum(spark: SparkSession, folder: str) -> DataFrame:
    """The national population total the shares divide by."""
    return states.total_population(read_raw_tables(spark, folder).population)


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each raw table, counted without reading any column."""
    t = read_raw_tables(spark, folder)
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in (
            ("ev_registrations", t.registrations), ("vehicle_specs", t.specs),
            ("state_population", t.population), ("state_codes", t.codes),
        )
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Raw registration records per state value."""
    return reports.group_count(_records(spark, folder), ["state"])
