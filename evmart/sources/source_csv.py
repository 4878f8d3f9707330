"""The study's inputs as delivered by their publishers: headered CSV files.

Headers are human-readable ("VIN (1-10)", "Model Year", "Electric Vehicle
Type"); they are mapped to the library's column names by one rule (lower
case, runs of other characters made one underscore), plus the two renames of
the state tables.  Every field is read as text; empty fields become NULL.
The registry's vehicle id and landing time, when present, are cast to their
types.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evmart.sources.files import csv_scan
from evmart.sources.tables import RawTables

# state tables name their columns differently from the library
POPULATION_RENAMES = {"state": "state_name", "popestimate2019": "pop_estimate"}
CODE_RENAMES = {"state": "state_name"}

_TYPED = {"dol_vehicle_id": "bigint", "ingested_at": "timestamp"}


def snake_case(header: str) -> str:
    return re.sub(r"[^0-9a-z]+", "_", header.lower()).strip("_")


def read_source_csv(spark: SparkSession, uri: str, renames: dict[str, str] | None = None) -> DataFrame:
    """Read one headered CSV source with library column names."""
    df = csv_scan(spark, uri, escape_quotes=True)
    renames = renames or {}
    cols = []
    for header in df.columns:
        name = snake_case(header)
        name = renames.get(name, name)
        col = F.col(f"`{header}`")
        cols.append((col.try_cast(_TYPED[name]) if name in _TYPED else col).alias(name))
    return df.select(*cols)


def read_source_tables(
    spark: SparkSession, registrations_uri: str, catalog_uri: str, population_uri: str, codes_uri: str
) -> RawTables:
    return RawTables(
        registrations=read_source_csv(spark, registrations_uri),
        specs=read_source_csv(spark, catalog_uri),
        population=read_source_csv(spark, population_uri, POPULATION_RENAMES),
        codes=read_source_csv(spark, codes_uri, CODE_RENAMES),
    )
