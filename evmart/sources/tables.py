"""The four raw inputs of the study, stored as one Parquet dataset each.

Every field is raw text except the registry's vehicle id (bigint) and the
landing time (timestamp).  Tables are addressed by name under a folder given
by the caller.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

REGISTRATIONS = "ev_registrations"
VEHICLE_SPECS = "vehicle_specs"
STATE_POPULATION = "state_population"
STATE_CODES = "state_codes"

# columns of one registration record, in delivery order
REGISTRATION_COLUMNS = [
    "vin_1_10", "county", "city", "state", "postal_code", "model_year", "make", "model",
    "electric_vehicle_type", "cafv_eligibility", "electric_range", "base_msrp",
    "legislative_district", "dol_vehicle_id", "vehicle_location", "electric_utility",
    "census_tract", "extract_month", "ingested_at",
]

REGISTRATION_SCHEMA = (
    "vin_1_10 string, county string, city string, state string, postal_code string, "
    "model_year string, make string, model string, electric_vehicle_type string, "
    "cafv_eligibility string, electric_range string, base_msrp string, "
    "legislative_district string, dol_vehicle_id bigint, vehicle_location string, "
    "electric_utility string, census_tract string, extract_month string, "
    "ingested_at timestamp"
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    registrations: DataFrame
    specs: DataFrame
    population: DataFrame
    codes: DataFrame


def read_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    """Lazily open the four inputs; nothing is scanned until an action."""
    return RawTables(
        registrations=read_table(spark, folder, REGISTRATIONS),
        specs=read_table(spark, folder, VEHICLE_SPECS),
        population=read_table(spark, folder, STATE_POPULATION),
        codes=read_table(spark, folder, STATE_CODES),
    )
