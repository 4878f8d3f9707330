"""evmart: a Spark-native study of electric-vehicle registrations.

The library cleans raw registration extracts and a vehicle catalog, enriches
registrations with state population shares and specifications, publishes the
result as partitioned Parquet behind a quality gate, loads it into a warehouse
table, and reports on it by place, vehicle and time.  Every step is a
DataFrame transformation planned by Catalyst; actions happen only in sinks,
checks and the publishing jobs.

Subpackages:
    functions  column expressions (number parsing, rounding, text folding, geometry)
    sources    readers and writers (raw tables, CSV, partitioned Parquet, warehouse, landing)
    operators  DataFrame -> DataFrame building blocks and reports
    plans      end-to-end jobs and the per-query entry points
    streaming  Structured Streaming versions of the ingest and running counts
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
