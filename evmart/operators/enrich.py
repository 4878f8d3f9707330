"""Enrichment: registrations left-joined to state shares and catalog specifications.

Both joins are left outer equi-joins on text compared exactly; NULL matches
nothing.  The state side is a dimension of a few dozen rows and the catalog is
bounded (it lists models, not vehicles); each is broadcast after a check of
Spark's size estimate (:mod:`evmart.operators.sizing`), so the registrations
are never shuffled for these joins, and a side that ever grew past the bound
would fall back to a shuffle join.  The state join comes first and the catalog join, which can repeat a
registration once per matching specification, last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evmart.operators.cleaning import (
    REGISTRATION_DISTINCT_SQL,
    REGISTRATION_LOG_SQL,
    VEHICLE_CATALOG_SQL,
)
from evmart.operators.sizing import broadcast_if_small
from evmart.operators.states import STATE_POPULATION_SHARE_SQL

COUNTY_COLUMNS = [
    "county", "state", "model", "electric_vehicle_type", "population", "ratio", "model_name",
    "year", "transmission_type", "engine_type", "engine_size", "manufacturer", "category", "fuel",
]

CITY_COLUMNS = [
    "ID", "city", "state", "model_year", "manufacturer", "model_name", "electric_vehicle_type",
    "population", "ratio", "transmission_type", "engine_type", "engine_size", "category", "fuel",
]

SPEC_COLUMNS = ["transmission_type", "engine_type", "engine_size", "category", "fuel"]


def join_state_share(facts: DataFrame, share: DataFrame) -> DataFrame:
    """Attach population and ratio by the registration's two-letter state code."""
    states = share.where(F.col("code").isNotNull()).select(
        F.col("code").alias("state"), "population", "ratio"
    )
    joined = facts.join(broadcast_if_small(states), on="state", how="left")
    return joined.select(*facts.columns, "population", "ratio")


def join_catalog(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach every catalog specification whose (model_name, year, manufacturer) equals the fact's.

    ``facts`` carries the keys as model_name, model_year and manufacturer; a
    key with several specifications repeats the fact once per specification.
    """
    specs = catalog.select(
        F.col("model_name"), F.col("year").alias("model_year"), "manufacturer", *SPEC_COLUMNS
    )
    keys = ["model_name", "model_year", "manufacturer"]
    joined = facts.join(broadcast_if_small(specs), on=keys, how="left")
    return joined.select(*facts.columns, *SPEC_COLUMNS)


def enrich_by_county(log: DataFrame, share: DataFrame, catalog: DataFrame) -> DataFrame:
    """The county-level table: every cleaned registration, repeats kept, nothing deduplicated."""
    with_state = join_state_share(log, share)
    specs = catalog.select(
        F.col("model_name").alias("_model"),
        F.col("year").alias("_year"),
        F.col("manufacturer").alias("_make"),
        "model_name", "year", "manufacturer", *SPEC_COLUMNS,
    )
    joined = with_state.join(
        broadcast_if_small(specs),
        (F.col("model") == F.col("_model"))
        & (F.col("model_year") == F.col("_year"))
        & (F.col("make") == F.col("_make")),
        "left",
    )
    return joined.select(*COUNTY_COLUMNS)


def enrich_by_city(distinct_regs: DataFrame, share: DataFrame, catalog: DataFrame) -> DataFrame:
    """The city-level table: distinct registrations with share and specifications.

    No final ``distinct`` is needed: the registrations are distinct, share rows
    with one code differ in population or ratio, catalog rows with one key
    differ in their specification columns, and the only columns dropped are
    join keys equal to kept ones.  Skipping it saves a full shuffle of the
    largest table.
    """
    return join_catalog(join_state_share(distinct_regs, share), catalog).select(*CITY_COLUMNS)



# SQL statements of both enriched tables, for checking against DuckDB.

ENRICH_INPUTS_SQL = (
    f"WITH catalog AS ({VEHICLE_CATALOG_SQL}), log AS ({REGISTRATION_LOG_SQL}), "
    f"regs AS ({REGISTRATION_DISTINCT_SQL}), share AS ({STATE_POPULATION_SHARE_SQL}) "
)

JOIN_STATE_LOOKUP_SQL = ENRICH_INPUTS_SQL + """
SELECT l.*, s.population, s.ratio FROM log l LEFT JOIN share s ON s.code = l.state
"""

JOIN_CATALOG_SQL = ENRICH_INPUTS_SQL + """
SELECT r.*, c.transmission_type, c.engine_type, c.engine_size, c.category, c.fuel
FROM regs r LEFT JOIN catalog c
  ON c.model_name = r.model_name AND c.year = r.model_year AND c.manufacturer = r.manufacturer
"""

COUNTY_ENRICHMENT_SQL = ENRICH_INPUTS_SQL + """
SELECT l.county, l.state, l.model, l.electric_vehicle_type, s.population, s.ratio, c.model_name,
       c.year, c.transmission_type, c.engine_type, c.engine_size, c.manufacturer, c.category, c.fuel
FROM log l
LEFT JOIN share s ON s.code = l.state
LEFT JOIN catalog c ON c.model_name = l.model AND c.year = l.model_year AND c.manufacturer = l.make
"""

CITY_ENRICHMENT_SQL = ENRICH_INPUTS_SQL + """
SELECT DISTINCT r."ID", r.city, r.state, r.model_year, r.manufacturer, r.model_name,
       r.electric_vehicle_type, s.population, s.ratio, c.transmission_type, c.engine_type,
       c.engine_size, c.category, c.fuel
FROM regs r
LEFT JOIN share s ON s.code = r.state
LEFT JOIN catalog c ON c.model_name = r.model_name AND c.year = r.model_year
                   AND c.manufacturer = r.manufacturer
"""
