"""Readers and writers: raw tables, CSV, partitioned Parquet, warehouse and landing."""

from evmart.sources.tables import RawTables, read_raw_tables, read_table
from evmart.sources.files import (
    csv_scan,
    csv_export,
    parquet_scan,
    write_partitioned,
    read_partitioned,
)

__all__ = [
    "RawTables",
    "read_raw_tables",
    "read_table",
    "csv_scan",
    "csv_export",
    "parquet_scan",
    "write_partitioned",
    "read_partitioned",
]
