"""The current registrations and the address history as stored tables that records are merged into.

Both tables are partitioned by a hash of the vehicle id, so all that a vehicle has lies in
one partition.  Merging records reads and rewrites the partitions of their vehicles
and leaves the others' files alone.  Spark knows the tables as clustered by vehicle.  A merge first
writes the new records to files of the same clusters, which take a fraction of the room of shuffled
rows, so nothing is shuffled.  Records may come in any order and more than once:
the tables end up the same as those worked out from all records together, so a merge
that stopped between partitions is finished by running it again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evmart.operators import registry
from evmart.sources.tables import REGISTRATION_COLUMNS, REGISTRATION_SCHEMA
from evmart.sources.warehouse import clustered_by, clustered_copy, create_target_like, replace_clustered_partitions

BUCKET = "vehicle_bucket"
BUCKETS = 16
BUCKET_ROWS = 500_000
VEHICLE = "dol_vehicle_id"


def buckets_for(rows: int) -> int:
    """Partitions of a new table that is to hold so many rows: one is sorted in memory by one task."""
    return max(BUCKETS, rows // BUCKET_ROWS)


def _create(spark: SparkSession, table: str, rows: DataFrame, location: str, buckets: int) -> None:
    create_target_like(spark, table, rows.withColumn(BUCKET, F.lit(0)), location, BUCKET, clustered_by(VEHICLE, buckets))
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{BUCKET}s' = '{buckets}')")


def _merge(records: DataFrame, table: str, merged: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the partitions of the records' vehicles by what ``merged`` makes of stored and new records."""
    spark = records.sparkSession
    buckets = int(spark.sql(f"SHOW TBLPROPERTIES {table} ('{BUCKET}s')").first()["value"])
    # the hash by which Spark clusters tables and deals out rows
    bucket = F.pmod(F.hash(VEHICLE), F.lit(buckets)).cast("int")
    with clustered_copy(records, table, VEHICLE, buckets) as arrived:
        touched = [row[0] for row in arrived.select(bucket).distinct().collect()]
        # a union keeps the clustering only if the stored column goes by a name of its own
        columns = [F.col(c).alias("_stored_vehicle") if c == VEHICLE else F.col(c) for c in records.columns]
        stored = spark.table(table).where(F.col(BUCKET).isin(touched)).select(*columns)
        both = stored.union(arrived).withColumnRenamed("_stored_vehicle", VEHICLE)
        replace_clustered_partitions(merged(both).withColumn(BUCKET, bucket), table)


def create_current_table(spark: SparkSession, table: str, location: str, buckets: int = BUCKETS) -> None:
    """An empty table of current registrations."""
    _create(spark, table, spark.createDataFrame([], REGISTRATION_SCHEMA), location, buckets)


def merge_current(records: DataFrame, table: str) -> None:
    """Update or insert the records' vehicles; a record never replaces one of a newer extract."""
    _merge(records.select(*REGISTRATION_COLUMNS), table, registry.current_registrations)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """One row per vehicle, its newest record."""
    return spark.table(table).select(*REGISTRATION_COLUMNS)


def create_history_table(spark: SparkSession, table: str, location: str, buckets: int = BUCKETS) -> None:
    """An empty table of address records."""
    empty = registry.address_records(spark.createDataFrame([], REGISTRATION_SCHEMA))
    _create(spark, table, empty, location, buckets)


def extend_history(records: DataFrame, table: str) -> None:
    """Place the records in their vehicles' address histories, late ones among those of their month."""
    _merge(records.select(*registry.ADDRESS_RECORD_COLUMNS), table, registry.address_records)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """Dated address versions of every vehicle."""
    return registry.address_versions(spark.table(table))
