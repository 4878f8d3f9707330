"""A few hand-written rows covering fan-out, join misses, NULL groups and rounding ties.

All names, codes and figures here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from evmart.sources.tables import REGISTRATION_SCHEMA

PHEV = "Plug-in Hybrid Electric Vehicle (PHEV)"
BEV = "Battery Electric Vehicle (BEV)"

# vin, county, city, state, model_year, make, model, type
REGISTRATIONS = [
    ("V1", "North", "ASTON", "AA", "2020", "ACME", "AERO", PHEV),
    ("V1", "North", "ASTON", "AA", "2020", "ACME", "AERO", PHEV),
    ("V2", "North", "ASTON", "AA", "2021", "ZENITH", "BRIO", BEV),
    ("V3", "South", "BRILL", "BB", "2019", "ZENITH", "BRIO", BEV),
    ("V4", None, None, "ZZ", "2021", "ZENITH", "BRIO", BEV),
    ("V5", "South", "BRILL", None, "2020", "ACME", "AERO", PHEV),
    ("V6", "South", "BRILL", "BB", "2020", "ACME ", "AERO", PHEV),
]

# model, year, manufacturer, transmission, engine type, engine size, category, fuel
SPECS = [
    ("Aero", "2020", "Acme", "Auto", "SI", "1.5L", "Sedan", "Hybrid"),
    ("AERO", "2020", "ACME", "Auto", "SI", "1.5L", "Sedan", "Hybrid"),
    ("Aero", "2020", "Acme", "CVT", "SI", "2.0L", "Sedan", "Hybrid"),
    ("Brio", "2021", "Zenith", "Auto", None, None, "SUV", "Electric"),
    (None, "2021", "Zenith", "Auto", None, None, "SUV", "Electric"),
]

# two rounding ties (37.25 and 0.15) and a state without a code
POPULATION = [("Alpha", "1200"), ("Beta", "745"), ("Gamma", "3"), ("Delta", "52")]
CODES = [("Alpha", "AA"), ("Beta", "BB"), ("Gamma", "GG"), ("Omega", "OO")]


def write_edge_tables(spark: SparkSession, folder: str) -> str:
    landed = dt.datetime(2024, 2, 3, 12, 0, 0)
    regs = [
        (vin, county, city, state, None, year, make, model, etype, None, None, None, None,
         1000 + i, None, None, None, "2024-01", landed)
        for i, (vin, county, city, state, year, make, model, etype) in enumerate(REGISTRATIONS)
    ]
    spark.createDataFrame(regs, REGISTRATION_SCHEMA).write.parquet(os.path.join(folder, "ev_registrations.parquet"))
    specs = [(i, m, y, mf, tr, et, es, c, f, None, None) for i, (m, y, mf, tr, et, es, c, f) in enumerate(SPECS)]
    spark.createDataFrame(
        specs,
        "vehicle_id bigint, model string, model_year string, manufacturer string, transmission_type string, "
        "engine_type string, engine_size string, category string, fuel string, electric_range string, notes string",
    ).write.parquet(os.path.join(folder, "vehicle_specs.parquet"))
    spark.createDataFrame(
        [(n, p, "40.0", "-100.0") for n, p in POPULATION], "state_name string, pop_estimate string, lat string, long string"
    ).write.parquet(os.path.join(folder, "state_population.parquet"))
    spark.createDataFrame(
        [(n, n[:3] + ".", c) for n, c in CODES], "state_name string, abbrev string, code string"
    ).write.parquet(os.path.join(folder, "state_codes.parquet"))
    return folder
