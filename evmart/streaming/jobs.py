"""Structured Streaming jobs over registration extracts arriving as files.

Every job reads files with the registration schema declared up front (no
inference) and keeps its progress and operator state in a checkpoint folder,
so a stopped job restarted with the same folders resumes where it left off:
file sinks commit each micro-batch exactly once, ``foreachBatch`` sinks
write each batch to a folder named by its batch id, so replaying a batch
after a failure rewrites the same folder instead of adding a copy, and merging a
batch into a stored table a second time changes nothing.

Jobs are started with an ``availableNow`` trigger by default: they process
what has arrived, in micro-batches, and stop.  Pass another trigger to run
continuously.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from evmart.functions import delay_days, month_end_days
from evmart.plans.vehicle_tables import merge_current
from evmart.session import list_dir, path_exists
from evmart.sources.landing import with_validity
from evmart.sources.tables import REGISTRATION_COLUMNS, REGISTRATION_SCHEMA
from evmart.sources.warehouse import create_target_like, read_partitions, replace_partitions

MONTH = "extract_month"


def registration_stream(spark: SparkSession, source_uri: str, files_per_batch: int | None = None) -> DataFrame:
    """Registration files under ``source_uri`` as a stream, schema declared.

    By default each micro-batch takes every file that has arrived; a limit
    keeps batches small and, for deliveries in landing order, lets the
    watermark advance file by file.
    """
    reader = spark.readStream.schema(REGISTRATION_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_uri)


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_until_idle(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish; re-raise any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _batch_folder_sink(uri: str):
    """foreachBatch writer: each micro-batch replaces the folder of its own batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{uri}/batch_id={batch_id}")

    return write


# --- landing ------------------------------------------------------------------------------


def ingest_registrations(
    stream: DataFrame, landed_uri: str, quarantine_uri: str, checkpoint_root: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Land each arriving record exactly once: valid ones by month, invalid ones quarantined."""
    annotated = with_validity(stream)
    landed = (
        annotated.where(~F.col("quarantined")).select(*REGISTRATION_COLUMNS)
        .writeStream.format("parquet").partitionBy(MONTH).option("path", landed_uri)
    )
    quarantined = (
        annotated.where(F.col("quarantined")).drop("quarantined")
        .writeStream.format("parquet").partitionBy(MONTH).option("path", quarantine_uri)
    )
    return [
        _start(landed, f"{checkpoint_root}/landed", trigger),
        _start(quarantined, f"{checkpoint_root}/quarantine", trigger),
    ]


def read_stream_output(spark: SparkSession, uri: str, schema: str = REGISTRATION_SCHEMA) -> DataFrame:
    """Rows that a stream has committed under ``uri``, with the columns of ``schema``."""
    # partition columns would come last, and those of the folders besides
    return spark.read.schema(schema).parquet(uri).select(*StructType.fromDDL(schema).names)


# --- exact-repeat removal and alerts --------------------------------------------------------


RECORD_KEY = ["record_hash", "record_check"]
SEEN_SCHEMA = f"{RECORD_KEY[0]} bigint, {RECORD_KEY[1]} bigint, batch_id bigint, {MONTH} string"


def _record_key() -> list[Column]:
    """128 bits that tell a record from every other; where it has NULLs counts as well."""
    values = [*REGISTRATION_COLUMNS, *(F.col(c).isNull() for c in REGISTRATION_COLUMNS)]
    return [F.xxhash64(*values).alias(RECORD_KEY[0]), F.xxhash64(F.lit("check"), *values).alias(RECORD_KEY[1])]


def create_seen_table(spark: SparkSession, table: str, location: str) -> None:
    """An empty table of the keys of records that a stream has written, by month."""
    create_target_like(spark, table, spark.createDataFrame([], SEEN_SCHEMA), location, MONTH)


def _unseen(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """The batch's distinct rows without those of earlier keys; one shuffle by key serves both steps."""
    return batch.repartition(*RECORD_KEY).distinct().join(earlier.select(*RECORD_KEY), RECORD_KEY, "left_anti")


def _new_rows_sink(uri: str, seen_table: str):
    """foreachBatch writer of the rows whose records neither this batch nor an earlier one has written.

    A batch reads the stored keys of its own months, and puts its new keys with them in one
    write, so a month's keys stay in few files.  Records may arrive in any order, and no state
    grows with the stream.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        months = [row[0] for row in batch.select(MONTH).distinct().collect()]
        of_months = F.coalesce(F.col(MONTH).isin([m for m in months if m is not None]), F.lit(None in months))
        earlier = read_partitions(spark, seen_table).where(of_months & (F.col("batch_id") < batch_id))
        folder = f"{uri}/batch_id={batch_id}"
        _unseen(batch, earlier).write.option("compression", "zstd").mode("overwrite").partitionBy(MONTH).parquet(folder)
        written = spark.read.schema(SEEN_SCHEMA).parquet(folder).withColumn("batch_id", F.lit(batch_id).cast("long"))
        replace_partitions(earlier.unionByName(written), seen_table)

    return write


def dedup_ingest(
    stream: DataFrame, out_uri: str, seen_table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write each distinct record once, at its first arrival, partitioned by month."""
    rows = stream.select(*REGISTRATION_COLUMNS, *_record_key())
    return _start(rows.writeStream.foreachBatch(_new_rows_sink(out_uri, seen_table)), checkpoint, trigger)


ALERT_SCHEMA = "dol_vehicle_id bigint, extract_month string, ingested_at timestamp, delay_days double"


def late_row_alerts(
    stream: DataFrame, out_uri: str, seen_table: str, checkpoint: str, late_after_days: float = 7.0,
    trigger: dict | None = None,
) -> StreamingQuery:
    """One alert per distinct record landing over a week after its month closed."""
    delay = delay_days(F.col(MONTH), F.col("ingested_at"))
    late = stream.select("dol_vehicle_id", MONTH, "ingested_at", delay.alias("delay_days"), *_record_key())
    late = late.where(F.col("delay_days") > late_after_days)
    return _start(late.writeStream.foreachBatch(_new_rows_sink(out_uri, seen_table)), checkpoint, trigger)


# --- running counts -----------------------------------------------------------------------


def state_counts(
    stream: DataFrame, out_uri: str, checkpoint_root: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Running records and distinct vehicles per state, as two stateful queries.

    Each emits, per micro-batch, the states whose counts changed.
    """
    rows = stream.where(F.col("state").isNotNull())
    records = rows.groupBy("state").agg(F.count(F.lit(1)).alias("records"))
    vehicles = (
        rows.select("state", "dol_vehicle_id").dropDuplicates(["state", "dol_vehicle_id"])
        .groupBy("state").agg(F.count(F.lit(1)).alias("vehicles"))
    )
    return [
        _start(records.writeStream.outputMode("update").foreachBatch(_batch_folder_sink(f"{out_uri}/records")),
               f"{checkpoint_root}/records", trigger),
        _start(vehicles.writeStream.outputMode("update").foreachBatch(_batch_folder_sink(f"{out_uri}/vehicles")),
               f"{checkpoint_root}/vehicles", trigger),
    ]


def _latest_count(spark: SparkSession, uri: str, name: str) -> DataFrame:
    """The last emitted count per state among all batch folders."""
    updates = spark.read.schema(f"state string, {name} bigint, batch_id bigint").parquet(uri)
    return updates.groupBy("state").agg(F.max_by(name, "batch_id").alias(name))


def read_state_counts(spark: SparkSession, out_uri: str) -> DataFrame:
    records = _latest_count(spark, f"{out_uri}/records", "records")
    vehicles = _latest_count(spark, f"{out_uri}/vehicles", "vehicles")
    return records.join(vehicles, on="state", how="full").select(
        "state", F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("vehicles", F.lit(0)).alias("vehicles")
    )


# --- per-month counts that close 30 days after the month ----------------------------------

MONTH_COUNT_SCHEMA = "extract_month string, accepted_rows bigint, dropped_rows bigint"
MONTH_STATE_SCHEMA = f"{MONTH_COUNT_SCHEMA}, deadline bigint, was_final boolean, final boolean, reached bigint"


def monthly_counts_with_lateness(
    stream: DataFrame, out_uri: str, checkpoint: str, grace_days: int = 30, trigger: dict | None = None
) -> StreamingQuery:
    """Accepted and dropped records per extract month, accepted up to ``grace_days`` after it closes.

    A month is final once a record that landed after its grace has arrived; the batch
    that brings it writes the month's accepted count under ``final``, once.  Records
    that arrive for a final month are dropped, whenever they landed.  Every batch
    stores one row a month, with its counts and how far the stream has come, from
    which the next batch goes on.
    """
    deadline = (month_end_days(F.col(MONTH)) + F.lit(grace_days)).cast("bigint") * F.lit(86_400_000_000)
    landed = F.unix_micros("ingested_at")

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = batch.groupBy(MONTH, deadline.alias("deadline")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(landed > deadline).alias("late"), F.max(landed).alias("newest")
        ).persist()
        before = spark.createDataFrame([], MONTH_STATE_SCHEMA)
        if batch_id:
            before = spark.read.schema(MONTH_STATE_SCHEMA).parquet(f"{out_uri}/months/batch_id={batch_id - 1}")
        passed = before.agg(F.max("reached")).first()[0] or 0
        reached = max(passed, arrived.agg(F.max("newest")).first()[0] or 0)
        dropped = F.when(F.col("deadline") < passed, F.col("rows")).otherwise(F.col("late"))
        counted = arrived.select(MONTH, (F.col("rows") - dropped).alias("accepted_rows"), dropped.alias("dropped_rows"), "deadline")
        months = before.drop("was_final", "reached").unionByName(counted.withColumn("final", F.lit(False)))
        months = months.groupBy(MONTH, "deadline").agg(
            F.sum("accepted_rows").alias("accepted_rows"), F.sum("dropped_rows").alias("dropped_rows"), F.max("final").alias("was_final")
        )
        months = months.withColumns({"final": F.coalesce(F.col("deadline") < reached, F.lit(False)), "reached": F.lit(reached)})
        stored = f"{out_uri}/months/batch_id={batch_id}"
        months.coalesce(1).write.mode("overwrite").parquet(stored)
        arrived.unpersist()
        closed = spark.read.schema(MONTH_STATE_SCHEMA).parquet(stored).where("final AND NOT was_final")
        closed.select(MONTH, "accepted_rows").write.mode("overwrite").parquet(f"{out_uri}/final/batch_id={batch_id}")

    return _start(stream.writeStream.foreachBatch(count), checkpoint, trigger)


def read_final_counts(spark: SparkSession, out_uri: str) -> DataFrame:
    """Accepted records of every final month, each written once."""
    final = spark.read.schema("extract_month string, accepted_rows bigint").parquet(f"{out_uri}/final")
    return final.select(MONTH, "accepted_rows")


def read_monthly_counts(spark: SparkSession, out_uri: str) -> DataFrame:
    """Accepted and dropped records of every month so far, final or not."""
    batches = sorted(int(name.partition("=")[2]) for name in list_dir(spark, f"{out_uri}/months"))
    done = [batch for batch in batches if path_exists(spark, f"{out_uri}/months/batch_id={batch}/_SUCCESS")]
    return spark.read.schema(MONTH_COUNT_SCHEMA).parquet(f"{out_uri}/months/batch_id={done[-1]}")


# --- the current table, maintained as records arrive ----------------------------------------


def current_registrations_stream(
    stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Merge arriving records into a stored table of current registrations.

    A late record of an older extract never replaces a newer one, and merging a batch
    again after a restart changes nothing.  Read it with
    :func:`evmart.plans.vehicle_tables.read_current`.
    """
    writer = stream.writeStream.foreachBatch(lambda batch, _: merge_current(batch, table))
    return _start(writer, checkpoint, trigger)
