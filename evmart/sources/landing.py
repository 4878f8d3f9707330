"""Landing of monthly registration extracts as delivered.

A delivery is checked against the expected columns and types before anything
is written.  Each record is then valid (state, model_year, make and model all
present; white-space-only text counts as present) or quarantined with the
names of its missing fields.  Both kinds are stored by one write in one catalog table
partitioned by ``extract_month``, and read apart.  A delivery replaces each of its
months in one step, so valid and quarantined records always add up to what was
delivered, and leaves every other month as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from evmart.operators.cleaning import REGISTRATION_REQUIRED
from evmart.sources.tables import REGISTRATION_COLUMNS, REGISTRATION_SCHEMA
from evmart.sources.warehouse import create_target_like, read_partitions, replace_partition, replace_partitions

MONTH = "extract_month"


class DeliveryRejected(ValueError):
    """The delivery lacks an expected column or has one of the wrong type."""


def expected_schema() -> StructType:
    return _parse_datatype_string(REGISTRATION_SCHEMA)


def check_delivery(df: DataFrame) -> None:
    """Raise :class:`DeliveryRejected` unless every expected column exists with its type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected_schema().fields:
        if field.name not in have:
            problems.append(f"missing {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, not {field.dataType.simpleString()}")
    if problems:
        raise DeliveryRejected("; ".join(problems))


def with_validity(df: DataFrame) -> DataFrame:
    """Add ``quarantined`` and ``missing_fields`` (required fields that are NULL, in rule order)."""
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REGISTRATION_REQUIRED]),
        lambda x: x.isNotNull(),
    )
    return df.select(*REGISTRATION_COLUMNS).withColumn("missing_fields", missing).withColumn(
        "quarantined", F.size("missing_fields") > 0
    ).select(*REGISTRATION_COLUMNS, "quarantined", "missing_fields")


def create_landing_table(spark: SparkSession, table: str, location: str) -> None:
    """An empty table for landed and quarantined records."""
    create_target_like(spark, table, with_validity(spark.createDataFrame([], REGISTRATION_SCHEMA)), location, MONTH)


def land_delivery(df: DataFrame, table: str) -> None:
    """Check and store one delivery; only the months it holds are replaced."""
    check_delivery(df)
    replace_partitions(with_validity(df), table)


def landed_with_reasons(spark: SparkSession, table: str) -> DataFrame:
    """All delivered records, each marked with its validity."""
    return read_partitions(spark, table).select(*REGISTRATION_COLUMNS, "quarantined", "missing_fields")


def read_landed(spark: SparkSession, table: str) -> DataFrame:
    """The valid records."""
    return landed_with_reasons(spark, table).where(~F.col("quarantined")).select(*REGISTRATION_COLUMNS)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """The invalid records with the names of their missing fields."""
    return landed_with_reasons(spark, table).where("quarantined").drop("quarantined")


def reload_month(redelivery: DataFrame, month: str, table: str) -> None:
    """Replace one extract month with a corrected redelivery, other months untouched.

    A redelivery with rows of other months is rejected; an empty one leaves the month empty.
    """
    check_delivery(redelivery)
    stray = redelivery.where(F.col(MONTH).isNull() | (F.col(MONTH) != F.lit(month))).limit(1).count()
    if stray:
        raise DeliveryRejected(f"redelivery of {month} holds rows of other months")
    replace_partition(redelivery.sparkSession, with_validity(redelivery), table, MONTH, month)


def month_counts(landed: DataFrame) -> DataFrame:
    """Rows and rows without an electric range per landed month."""
    return landed.groupBy(MONTH).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("electric_range").isNull()).alias("null_range_rows")
    )


# SQL statement of the landed and quarantined rows, for checking against DuckDB.

LANDING_SQL = """
SELECT * EXCLUDE (missing), len(missing) > 0 AS quarantined, missing AS missing_fields FROM (
  SELECT *, list_filter([CASE WHEN state IS NULL THEN 'state' END, CASE WHEN model_year IS NULL THEN 'model_year' END,
                         CASE WHEN make IS NULL THEN 'make' END, CASE WHEN model IS NULL THEN 'model' END],
                        lambda x: x IS NOT NULL) AS missing
  FROM ev_registrations)
"""
