"""File sources and sinks: headered CSV in, partitioned Parquet between steps, CSV reports out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def csv_scan(spark: SparkSession, uri: str, *, escape_quotes: bool = False) -> DataFrame:
    """Read headered CSV with every column as text; empty fields become NULL.

    Column names come from the header, so a supplied schema cannot bind the
    wrong column by position; callers select by name afterwards.  With
    ``escape_quotes`` doubled quotes inside quoted fields are unescaped.
    """
    reader = spark.read.option("header", True).option("inferSchema", False)
    if escape_quotes:
        reader = reader.option("escape", '"')
    return reader.csv(uri)


def csv_export(df: DataFrame, uri: str) -> None:
    """Write a report as header-less CSV part files, replacing any previous export.

    A sorted DataFrame keeps its order across the part files.  Values are
    written exactly: Spark's CSV writer would otherwise trim surrounding white
    space and merge values such as 'CITY' and 'CITY '.
    """
    (
        df.write.mode("overwrite")
        .option("header", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(uri)
    )


def read_csv_export(spark: SparkSession, uri: str, schema: str) -> DataFrame:
    """Read back a header-less report written by :func:`csv_export`.

    Quoted values may hold line breaks, so records are parsed across lines.
    Part files come back in any order.  An empty text, written as quotes, stays
    apart from NULL, written as nothing.
    """
    marker = "\x01"
    reader = spark.read.schema(schema).option("header", False).option("multiLine", True)
    return reader.option("emptyValue", marker).csv(uri).replace(marker, "")


def parquet_scan(spark: SparkSession, uri: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a Parquet dataset, restoring partition columns from folder names.

    Passing the schema keeps partition values such as '01' as text instead of
    letting partition discovery turn them into numbers.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(uri)


def partition_text(text: Column) -> Column:
    """A text as the value of a partition column.

    Folder names have no place for an empty text, which would come back as NULL.
    So an underscore goes before it, and before any text that starts with one.
    """
    return F.when((text == "") | text.startswith("_"), F.concat(F.lit("_"), text)).otherwise(text)


def text_of_partition(value: Column) -> Column:
    """The text that :func:`partition_text` has stored; filters on it still skip folders."""
    return F.when(value.startswith("_"), F.substr(value, F.lit(2))).otherwise(value)


def write_partitioned(
    df: DataFrame, uri: str, partition_col: str, *, dynamic: bool = False, rebalance: bool = True
) -> None:
    """Write Parquet with one folder per ``partition_col`` value, texts as :func:`partition_text`.

    Static mode replaces the whole dataset, including partitions absent from
    ``df``; dynamic mode replaces only the partitions ``df`` holds.  Rows are
    rebalanced on the partition column first so that each task writes few
    files, and AQE may split a dominant value over several tasks instead of
    sending it all to one.  Pass ``rebalance=False`` when ``df`` is already
    clustered on the partition column.
    """
    if rebalance:
        df = df.hint("rebalance", partition_col)
    if df.schema[partition_col].dataType == StringType():
        df = df.withColumn(partition_col, partition_text(F.col(partition_col)))
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy(partition_col)
        .parquet(uri)
    )


def read_partitioned(spark: SparkSession, uri: str, columns: list[str], schema: str, partition_col: str) -> DataFrame:
    """Read back a dataset of :func:`write_partitioned` with its columns in the given order."""
    stored = parquet_scan(spark, uri, schema)
    if stored.schema[partition_col].dataType == StringType():
        stored = stored.withColumn(partition_col, text_of_partition(F.col(partition_col)))
    return stored.select(*columns)
