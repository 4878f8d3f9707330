"""Cleaning of the raw registration log and the vehicle catalog.

Both inputs drop rows missing a required field (white-space-only text counts
as present), lower-case make and model so the two sides can be joined, and
rename source columns to the enriched table's names.  Repeated rows are
removed where a step says so; the county-level log keeps them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evmart.functions import lower_text

REGISTRATION_REQUIRED = ["state", "model_year", "make", "model"]
CATALOG_REQUIRED = ["model", "model_year", "manufacturer"]


def all_present(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def any_missing(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def filter_required(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where every listed column is non-NULL."""
    return df.where(all_present(cols))


def filter_any_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where at least one listed column is NULL; the complement of filter_required."""
    return df.where(any_missing(cols))


def select_rename(df: DataFrame, mapping: dict[str, Column | str]) -> DataFrame:
    """Project ``{new_name: source column or expression}`` in the given order."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(new) for new, src in mapping.items()])


def vehicle_catalog(specs: DataFrame) -> DataFrame:
    """Distinct catalog specifications keyed by lower-cased model, year and manufacturer.

    Entries differing only in id or letter case collapse; one key may keep
    several specifications, and each of them repeats a matching registration
    in the enriched table.
    """
    return select_rename(
        filter_required(specs, CATALOG_REQUIRED),
        {
            "model_name": lower_text(F.col("model")),
            "year": "model_year",
            "transmission_type": "transmission_type",
            "engine_type": "engine_type",
            "engine_size": "engine_size",
            "manufacturer": lower_text(F.col("manufacturer")),
            "category": "category",
            "fuel": "fuel",
        },
    ).distinct()


def registration_log(registrations: DataFrame) -> DataFrame:
    """County-level registration log: required fields present, repeats kept."""
    return select_rename(
        filter_required(registrations, REGISTRATION_REQUIRED),
        {
            "county": "county",
            "state": "state",
            "model_year": "model_year",
            "make": lower_text(F.col("make")),
            "model": lower_text(F.col("model")),
            "electric_vehicle_type": "electric_vehicle_type",
        },
    )


def _distinct_registration_columns(registrations: DataFrame) -> DataFrame:
    return select_rename(
        filter_required(registrations, REGISTRATION_REQUIRED),
        {
            "ID": "vin_1_10",
            "city": "city",
            "state": "state",
            "model_year": "model_year",
            "manufacturer": lower_text(F.col("make")),
            "model_name": lower_text(F.col("model")),
            "electric_vehicle_type": "electric_vehicle_type",
        },
    )


def rebalanced_by_state(df: DataFrame) -> DataFrame:
    """Rows redistributed by state before they are enriched and written by state.

    Rebalancing the narrow rows here, rather than the wider enriched rows
    after the catalog join has repeated some of them, moves less data; AQE
    splits a state holding a large share of the rows over several tasks, and
    each task then writes files for few states.
    """
    return df.hint("rebalance", "state")


def registration_log_by_state(registrations: DataFrame) -> DataFrame:
    """:func:`registration_log`, rebalanced by state for a partitioned write."""
    return rebalanced_by_state(registration_log(registrations))


def registration_distinct_by_state(registrations: DataFrame) -> DataFrame:
    """:func:`registration_distinct`, rebalanced by state for a partitioned write.

    The deduplication keeps its partial aggregation, which collapses exact
    copies before they are shuffled, however many there are.
    """
    return rebalanced_by_state(registration_distinct(registrations))


def registration_distinct(registrations: DataFrame) -> DataFrame:
    """City-level registrations: required fields present, repeated rows removed.

    ``ID`` is only the first ten VIN characters, so different vehicles with
    equal values merge, and a vehicle seen in several extracts appears once.
    """
    return _distinct_registration_columns(registrations).distinct()


# SQL statements of the three cleaned tables, for checking against DuckDB.

VEHICLE_CATALOG_SQL = """
SELECT DISTINCT lower(model) AS model_name, model_year AS year, transmission_type, engine_type,
       engine_size, lower(manufacturer) AS manufacturer, category, fuel
FROM vehicle_specs
WHERE model IS NOT NULL AND model_year IS NOT NULL AND manufacturer IS NOT NULL
"""

REGISTRATION_LOG_SQL = """
SELECT county, state, model_year, lower(make) AS make, lower(model) AS model, electric_vehicle_type
FROM ev_registrations
WHERE state IS NOT NULL AND model_year IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL
"""

REGISTRATION_DISTINCT_SQL = """
SELECT DISTINCT vin_1_10 AS "ID", city, state, model_year, lower(make) AS manufacturer,
       lower(model) AS model_name, electric_vehicle_type
FROM ev_registrations
WHERE state IS NOT NULL AND model_year IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL
"""

REGISTRATION_VALID_ROWS_SQL = """
SELECT * FROM ev_registrations
WHERE state IS NOT NULL AND model_year IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL
"""
