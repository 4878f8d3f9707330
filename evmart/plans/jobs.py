"""The study's batch jobs: enrich, publish, gate, load.

``county_enrichment_job`` is the monthly transform (county level, repeats
kept); ``city_enrichment_job`` is the analysis transform (distinct
registrations, city level) whose table is the one published to the
warehouse.  Both write Parquet partitioned by state and return the stored
table read back, so every later step works from what was actually written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evmart.operators.checks import enforce_gate, gate_report
from evmart.operators.cleaning import (
    registration_distinct,
    registration_distinct_by_state,
    registration_log,
    registration_log_by_state,
    vehicle_catalog,
)
from evmart.operators.enrich import (
    CITY_COLUMNS,
    CITY_ENRICHMENT_SQL,
    COUNTY_COLUMNS,
    enrich_by_city,
    enrich_by_county,
)
from evmart.operators.reports import distribution_by_city, distribution_by_state
from evmart.operators.registry import current_registrations
from evmart.operators.states import state_population_share
from evmart.operators.vehicles import MASTER_COLUMNS, MASTER_SCHEMA, vehicle_master
from evmart.session import shared_root
from evmart.sources.files import csv_export, read_partitioned, write_partitioned
from evmart.sources.tables import RawTables
from evmart.sources.warehouse import append_to_table

CITY_SCHEMA = (
    "ID string, city string, model_year string, manufacturer string, model_name string, "
    "electric_vehicle_type string, population int, ratio double, transmission_type string, "
    "engine_type string, engine_size string, category string, fuel string, state string"
)
COUNTY_SCHEMA = (
    "county string, model string, electric_vehicle_type string, population int, ratio double, "
    "model_name string, year string, transmission_type string, engine_type string, "
    "engine_size string, manufacturer string, category string, fuel string, state string"
)

VEHICLE_COLUMNS = [
    "dol_vehicle_id", "extract_month", "ingested_at", "state", "city", "model_year", "make", "model",
    "electric_vehicle_type", "electric_range",
]


def city_table(tables: RawTables, clustered_by_state: bool = False) -> DataFrame:
    """The city-level enriched table as a lazy plan (nothing written).

    With ``clustered_by_state`` the deduplicated registrations are
    rebalanced by state before the joins, and the partitioned write reuses
    that distribution: the second shuffle moves the narrow registrations
    instead of the wider, fanned-out output.  Callers that only aggregate the
    table leave it off.
    """
    regs = (registration_distinct_by_state if clustered_by_state else registration_distinct)(tables.registrations)
    return enrich_by_city(
        regs,
        state_population_share(tables.population, tables.codes),
        vehicle_catalog(tables.specs),
    )


def county_table(tables: RawTables, clustered_by_state: bool = False) -> DataFrame:
    """The county-level enriched table as a lazy plan (nothing written).

    With ``clustered_by_state`` the cleaned log is rebalanced by state before
    the joins, so the write needs no shuffle of the wider, fanned-out rows
    afterwards.
    """
    log = (registration_log_by_state if clustered_by_state else registration_log)(tables.registrations)
    return enrich_by_county(
        log,
        state_population_share(tables.population, tables.codes),
        vehicle_catalog(tables.specs),
    )


def read_city_table(spark: SparkSession, uri: str) -> DataFrame:
    """Open a stored city-level table with its partition column typed as text."""
    return read_partitioned(spark, uri, CITY_COLUMNS, CITY_SCHEMA, "state")


def read_county_table(spark: SparkSession, uri: str) -> DataFrame:
    return read_partitioned(spark, uri, COUNTY_COLUMNS, COUNTY_SCHEMA, "state")


def county_enrichment_job(spark: SparkSession, tables: RawTables, output_uri: str) -> DataFrame:
    """Enrich every cleaned registration and replace the output partitioned by state."""
    write_partitioned(county_table(tables, clustered_by_state=True), output_uri, "state", rebalance=False)
    return read_county_table(spark, output_uri)


def export_reports(published: DataFrame, state_report_uri: str, city_report_uri: str) -> None:
    """Write the state and city reports as header-less CSV, largest count first."""
    csv_export(distribution_by_state(published), state_report_uri)
    csv_export(distribution_by_city(published), city_report_uri)


def city_enrichment_job(
    spark: SparkSession,
    tables: RawTables,
    output_uri: str,
    state_report_uri: str | None = None,
    city_report_uri: str | None = None,
) -> DataFrame:
    """Publish the city-level table, then export both reports from the stored rows.

    The reports read the Parquet just written rather than recomputing the
    joins from the raw inputs.
    """
    write_partitioned(city_table(tables, clustered_by_state=True), output_uri, "state", rebalance=False)
    published = read_city_table(spark, output_uri)
    if state_report_uri and city_report_uri:
        export_reports(published, state_report_uri, city_report_uri)
    return published


def quality_gate_job(spark: SparkSession, output_uri: str) -> DataFrame:
    """Check the stored table (columns first, then NULLs); raise when it fails.

    The table is opened with the schema Spark discovers from the files, so a
    column missing from storage is reported missing.
    """
    stored = spark.read.parquet(output_uri)
    return enforce_gate(gate_report(spark, stored))


def vehicle_master_job(spark: SparkSession, tables: RawTables, output_uri: str) -> DataFrame:
    """Replace the table of one enriched row per vehicle, check it as stored, and return it.

    Raises :class:`~evmart.operators.checks.GateFailed` when the stored table fails the quality gate.
    """
    shared_root(spark)
    share = state_population_share(tables.population, tables.codes)
    current = current_registrations(tables.registrations.select(*VEHICLE_COLUMNS)).checkpoint()
    write_partitioned(vehicle_master(current, share, tables.specs), output_uri, "state")
    quality_gate_job(spark, output_uri)
    return read_partitioned(spark, output_uri, MASTER_COLUMNS, MASTER_SCHEMA, "state")


def warehouse_load_job(spark: SparkSession, output_uri: str, table: str) -> None:
    """Append the stored table, partition column included, to ``table`` by column name."""
    append_to_table(spark, read_city_table(spark, output_uri), table)


def read_state_slice(spark: SparkSession, uri: str, state: str) -> DataFrame:
    """Rows of one state; the filter on the partition column prunes every other folder."""
    return read_city_table(spark, uri).where(F.col("state") == F.lit(state))


def loaded_rows_by_state(published: DataFrame) -> DataFrame:
    return published.groupBy("state").agg(F.count(F.lit(1)).alias("loaded_rows"))


def monthly_gated_publish(
    spark: SparkSession, tables: RawTables, output_uri: str, table: str
) -> DataFrame:
    """Transform, gate the stored output, and only then load it into the warehouse.

    A failed gate raises before the load, leaving the target untouched.
    Returns the rows added to the target per state.
    """
    published = city_enrichment_job(spark, tables, output_uri)
    quality_gate_job(spark, output_uri)
    append_to_table(spark, published, table)
    return loaded_rows_by_state(published)


# SQL statements of the job outputs that are not plain enriched tables.

LOADED_ROWS_BY_STATE_SQL = f"""
SELECT state, count(*) AS loaded_rows FROM ({CITY_ENRICHMENT_SQL}) e GROUP BY state
"""

SINGLE_STATE_SLICE_SQL = f"""
WITH e AS ({CITY_ENRICHMENT_SQL}),
busiest AS (SELECT state FROM e GROUP BY state ORDER BY count(*) DESC, state LIMIT 1)
SELECT * FROM e WHERE state = (SELECT state FROM busiest)
"""
