"""The registry over time: current records, first appearances and address history.

Every extract month re-delivers records, so one vehicle (``dol_vehicle_id``)
has several.  Its *current* record is the one of the newest extract month,
and among those the latest landed; a late record of an older extract never
replaces a newer one, whatever its landing time.  Ordering is total (the
remaining columns break ties, newest-first being the exact reverse of
oldest-first), so results do not depend on partitioning, a retried task
recomputes exactly what the lost one did, and the streaming version, which
keeps the greatest record, agrees with the batch one.

All per-vehicle work is partitioned by ``dol_vehicle_id``: a vehicle has a
handful of records, so no partition is skewed however large a state or city
grows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evmart.functions import delay_days, positive_digits, shift_month
from evmart.sources.tables import REGISTRATION_COLUMNS

ADDRESS_COLUMNS = ["state", "county", "city", "postal_code"]
ORDER_COLUMNS = ["dol_vehicle_id", "extract_month", "ingested_at"]
ADDRESS_RECORD_COLUMNS = [*ORDER_COLUMNS, *ADDRESS_COLUMNS]
_TIE_COLUMNS = ["state", *(c for c in REGISTRATION_COLUMNS if c not in ("state", *ORDER_COLUMNS))]


def _tie_columns(records: DataFrame) -> list[str]:
    """What breaks ties between different records of one landing: the columns at hand, so no others are read."""
    return [c for c in _TIE_COLUMNS if c in records.columns]


def _record_order(records: DataFrame, newest_first: bool) -> list[Column]:
    def direction(c: str) -> Column:
        col = F.col(c)
        return col.desc_nulls_last() if newest_first else col.asc_nulls_first()

    return [direction(c) for c in ["extract_month", "ingested_at", *_tie_columns(records)]]


def _pick_one(records: DataFrame, newest_first: bool) -> DataFrame:
    w = Window.partitionBy("dol_vehicle_id").orderBy(*_record_order(records, newest_first))
    return records.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_registrations(records: DataFrame) -> DataFrame:
    """One row per vehicle: its record of the greatest extract month, then latest landed."""
    return _pick_one(records, newest_first=True).select(*records.columns)


def registry_as_of(records: DataFrame, month: str) -> DataFrame:
    """Current records as the registry stood at the end of extract ``month``."""
    return current_registrations(records.where(F.col("extract_month") <= F.lit(month)))


def first_records(records: DataFrame) -> DataFrame:
    """Each vehicle's first record (earliest extract month, then earliest landing)."""
    return _pick_one(records, newest_first=False)


def monthly_new_registrations(records: DataFrame) -> DataFrame:
    """Vehicles first appearing in each extract month, per state (NULL state a group)."""
    return first_records(records).groupBy("extract_month", "state").agg(
        F.count(F.lit(1)).alias("new_vehicles")
    )


def months_array(records: DataFrame) -> Column:
    """All extract months present, as one sorted array computed in a scalar subquery.

    Months are a calendar dimension (a few per year of data), so the array is
    small however many records there are.
    """
    return records.agg(F.array_sort(F.collect_set("extract_month"))).scalar()


def cumulative_registrations_by_state(records: DataFrame) -> DataFrame:
    """Per state and every extract month present: new vehicles and their running total."""
    new = monthly_new_registrations(records).where(F.col("state").isNotNull())
    grid = (
        new.select("state").distinct()
        .select("state", F.explode(months_array(records)).alias("extract_month"))
    )
    filled = grid.join(new, on=["state", "extract_month"], how="left").fillna(0, subset=["new_vehicles"])
    running = Window.partitionBy("state").orderBy("extract_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return filled.select(
        "state", "extract_month", "new_vehicles", F.sum("new_vehicles").over(running).alias("cumulative_vehicles")
    )


def month_over_month_growth(records: DataFrame) -> DataFrame:
    """New vehicles per month across all states, against the calendar month before."""
    months = records.select("extract_month").distinct()
    new = monthly_new_registrations(records).groupBy("extract_month").agg(
        F.sum("new_vehicles").alias("new_vehicles")
    )
    totals = months.join(new, on="extract_month", how="left").fillna(0, subset=["new_vehicles"])
    before = totals.select(
        shift_month(F.col("extract_month"), 1).alias("extract_month"), F.col("new_vehicles").alias("previous")
    )
    joined = totals.join(before, on="extract_month", how="left")
    growth = F.when(
        F.col("previous") != 0, (F.col("new_vehicles") - F.col("previous")) / F.col("previous") * F.lit(100.0)
    )
    return joined.select("extract_month", "new_vehicles", "previous", growth.alias("growth_pct"))


def _same_address(prev_prefix: str) -> Column:
    return reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.col(f"{prev_prefix}{c}")) for c in ADDRESS_COLUMNS],
    )


def address_records(records: DataFrame) -> DataFrame:
    """Where each vehicle was at each of its records, with the address versions that records open.

    A version starts at a vehicle's first record and wherever the address differs
    from that of the record before; ``version`` and ``valid_to`` are NULL for records that
    go on with a version.  Those stay, since a late record may still come between them.

    Records are first narrowed to (vehicle, month, landing time, address) and
    made distinct, which collapses exact repeats with a partial aggregation
    before any shuffle, so even a record delivered a great many times costs
    one row per task.  Records tied on month and landing time are ordered by
    their address (the order among them is otherwise open).
    """
    narrow = records.select(*ADDRESS_RECORD_COLUMNS).distinct()
    w = Window.partitionBy("dol_vehicle_id").orderBy(
        "extract_month", "ingested_at", *[F.col(c).asc_nulls_first() for c in ADDRESS_COLUMNS]
    )
    lagged = narrow.select(
        "*", *[F.lag(c).over(w).alias(f"_prev_{c}") for c in ADDRESS_COLUMNS], F.row_number().over(w).alias("_seq")
    )
    opens = (F.col("_seq") == 1) | ~_same_address("_prev_")
    vw = Window.partitionBy("dol_vehicle_id", "_opens").orderBy("_seq")
    return lagged.withColumn("_opens", opens).select(
        *ADDRESS_RECORD_COLUMNS,
        F.when(F.col("_opens"), F.row_number().over(vw)).cast("int").alias("version"),
        F.when(F.col("_opens"), F.lead("extract_month").over(vw)).alias("valid_to"),
    )


def address_versions(placed: DataFrame) -> DataFrame:
    """The versions among the rows of :func:`address_records`."""
    return placed.where(F.col("version").isNotNull()).select(
        "dol_vehicle_id", "version", *ADDRESS_COLUMNS, F.col("extract_month").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def vehicle_move_history(records: DataFrame) -> DataFrame:
    """Address versions per vehicle: a new version whenever the address differs from the record before."""
    return address_versions(address_records(records))


def interstate_moves(history: DataFrame) -> DataFrame:
    """Moves between states from one address version to the next."""
    w = Window.partitionBy("dol_vehicle_id").orderBy("version")
    pairs = history.select(
        "dol_vehicle_id", F.col("state").alias("to_state"), F.lag("state").over(w).alias("from_state")
    ).where(
        F.col("from_state").isNotNull() & F.col("to_state").isNotNull() & (F.col("from_state") != F.col("to_state"))
    )
    return pairs.groupBy("from_state", "to_state").agg(
        F.count(F.lit(1)).alias("moves"), F.countDistinct("dol_vehicle_id").alias("vehicles")
    )


def range_research_updates(records: DataFrame) -> DataFrame:
    """Vehicles whose first record had range '0' and a later record a researched range.

    One aggregation per vehicle, no window: the first record is the least in
    record order, and the first researched record is the least among those
    with a positive range (it cannot be the first record, whose range is
    '0').  Both minima aggregate partially before the shuffle.
    """
    order = [F.col("extract_month"), F.col("ingested_at"), *[F.col(c) for c in _tie_columns(records)]]
    rng = positive_digits(F.col("electric_range"))
    per_vehicle = records.groupBy("dol_vehicle_id").agg(
        F.min(F.struct(*order)).alias("_first"),
        F.min(F.when(rng.isNotNull(), F.struct(*order, rng.alias("_range")))).alias("_researched"),
    )
    return per_vehicle.where(
        (F.col("_first.electric_range") == "0") & F.col("_researched").isNotNull()
    ).select(
        "dol_vehicle_id",
        F.col("_first.extract_month").alias("first_month"),
        F.col("_researched.extract_month").alias("researched_month"),
        F.col("_researched._range").alias("electric_range"),
    )


def late_row_report(records: DataFrame, late_after_days: float = 7.0) -> DataFrame:
    """Per extract month: rows, rows landing over a week after the month closed, worst delay."""
    delay = delay_days(F.col("extract_month"), F.col("ingested_at"))
    return records.select("extract_month", delay.alias("_delay")).groupBy("extract_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > late_after_days).alias("late_rows"),
        F.max("_delay").alias("max_delay_days"),
    )


# SQL statements for checking against DuckDB.  Record order matches
# _record_order: month, landing time, then the remaining columns, all in one direction.

def _order_sql(newest_first: bool) -> str:
    direction = "DESC NULLS LAST" if newest_first else "ASC NULLS FIRST"
    return ", ".join(f"{c} {direction}" for c in ["extract_month", "ingested_at", *_TIE_COLUMNS])


CURRENT_REGISTRATIONS_SQL = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY {_order_sql(True)}) AS _rn
  FROM ev_registrations) WHERE _rn = 1
"""

FIRST_RECORDS_SQL = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY {_order_sql(False)}) AS _rn
  FROM ev_registrations) WHERE _rn = 1
"""

REGISTRY_AS_OF_SQL = f"""
SELECT state, count(*) AS vehicles FROM (
  SELECT *, row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY {_order_sql(True)}) AS _rn
  FROM ev_registrations WHERE extract_month <= '2024-12') WHERE _rn = 1
GROUP BY state
"""

MONTHLY_NEW_SQL = f"""
SELECT extract_month, state, count(*) AS new_vehicles FROM ({FIRST_RECORDS_SQL}) GROUP BY extract_month, state
"""

CUMULATIVE_SQL = f"""
WITH new AS ({MONTHLY_NEW_SQL}),
grid AS (SELECT s.state, m.extract_month FROM (SELECT DISTINCT state FROM new WHERE state IS NOT NULL) s,
         (SELECT DISTINCT extract_month FROM ev_registrations) m)
SELECT g.state, g.extract_month, coalesce(n.new_vehicles, 0) AS new_vehicles,
       CAST(sum(coalesce(n.new_vehicles, 0)) OVER (PARTITION BY g.state ORDER BY g.extract_month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_vehicles
FROM grid g LEFT JOIN new n ON n.state = g.state AND n.extract_month = g.extract_month
"""

MONTH_OVER_MONTH_SQL = f"""
WITH totals AS (
  SELECT m.extract_month, CAST(coalesce(sum(n.new_vehicles), 0) AS BIGINT) AS new_vehicles
  FROM (SELECT DISTINCT extract_month FROM ev_registrations) m
  LEFT JOIN ({MONTHLY_NEW_SQL}) n ON n.extract_month = m.extract_month GROUP BY m.extract_month)
SELECT t.extract_month, t.new_vehicles, p.new_vehicles AS previous,
       CASE WHEN p.new_vehicles <> 0 THEN (t.new_vehicles - p.new_vehicles) / p.new_vehicles * 100.0 END AS growth_pct
FROM totals t LEFT JOIN totals p
  ON p.extract_month = strftime(CAST(t.extract_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

MOVE_HISTORY_SQL = """
WITH seq AS (
  SELECT dol_vehicle_id, extract_month, state, county, city, postal_code,
         row_number() OVER w AS _seq,
         lag(state) OVER w AS ps, lag(county) OVER w AS pc, lag(city) OVER w AS pci, lag(postal_code) OVER w AS pp
  FROM (SELECT DISTINCT dol_vehicle_id, extract_month, ingested_at, state, county, city, postal_code
        FROM ev_registrations)
  WINDOW w AS (PARTITION BY dol_vehicle_id ORDER BY extract_month, ingested_at, state NULLS FIRST,
               county NULLS FIRST, city NULLS FIRST, postal_code NULLS FIRST)),
starts AS (
  SELECT * FROM seq WHERE _seq = 1 OR NOT (state IS NOT DISTINCT FROM ps AND county IS NOT DISTINCT FROM pc
         AND city IS NOT DISTINCT FROM pci AND postal_code IS NOT DISTINCT FROM pp))
SELECT dol_vehicle_id, CAST(row_number() OVER v AS INTEGER) AS version, state, county, city, postal_code,
       extract_month AS valid_from, lead(extract_month) OVER v AS valid_to,
       lead(extract_month) OVER v IS NULL AS is_current
FROM starts WINDOW v AS (PARTITION BY dol_vehicle_id ORDER BY _seq)
"""

INTERSTATE_MOVES_SQL = f"""
WITH h AS ({MOVE_HISTORY_SQL}),
pairs AS (SELECT dol_vehicle_id, lag(state) OVER (PARTITION BY dol_vehicle_id ORDER BY version) AS from_state,
                 state AS to_state FROM h)
SELECT from_state, to_state, count(*) AS moves, count(DISTINCT dol_vehicle_id) AS vehicles FROM pairs
WHERE from_state IS NOT NULL AND to_state IS NOT NULL AND from_state <> to_state GROUP BY from_state, to_state
"""

RANGE_RESEARCH_SQL = f"""
WITH seq AS (
  SELECT dol_vehicle_id, extract_month, electric_range,
         row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY {_order_sql(False)}) AS _seq,
         CASE WHEN regexp_full_match(electric_range, '[0-9]+') AND TRY_CAST(electric_range AS DECIMAL(38,0)) > 0
              THEN TRY_CAST(electric_range AS INTEGER) END AS rng
  FROM ev_registrations),
firsts AS (SELECT dol_vehicle_id, extract_month AS first_month FROM seq WHERE _seq = 1 AND electric_range = '0'),
later AS (SELECT dol_vehicle_id, arg_min(extract_month, _seq) AS researched_month, arg_min(rng, _seq) AS electric_range
          FROM seq WHERE _seq > 1 AND rng IS NOT NULL GROUP BY dol_vehicle_id)
SELECT f.dol_vehicle_id, f.first_month, l.researched_month, l.electric_range
FROM firsts f JOIN later l ON l.dol_vehicle_id = f.dol_vehicle_id
"""

LATE_ROW_REPORT_SQL = """
WITH d AS (
  SELECT extract_month,
         (epoch(ingested_at) - epoch(CAST(CAST(extract_month || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP)))
           / 86400.0 AS delay
  FROM ev_registrations)
SELECT extract_month, count(*) AS rows, count(*) FILTER (WHERE delay > 7) AS late_rows, max(delay) AS max_delay_days
FROM d GROUP BY extract_month
"""

STATE_RECORD_COUNTS_SQL = """
SELECT state, count(*) AS records, count(DISTINCT dol_vehicle_id) AS vehicles
FROM ev_registrations WHERE state IS NOT NULL GROUP BY state
"""

_DELAY_SQL = (
    "(epoch(ingested_at) - epoch(CAST(CAST(extract_month || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP)))"
    " / 86400.0"
)

LATE_ALERTS_SQL = f"""
SELECT dol_vehicle_id, extract_month, ingested_at, {_DELAY_SQL} AS delay_days
FROM (SELECT DISTINCT * FROM ev_registrations) WHERE {_DELAY_SQL} > 7
"""

MONTH_LATENESS_SQL = f"""
SELECT extract_month, count(*) FILTER (WHERE {_DELAY_SQL} <= 30) AS accepted_rows,
       count(*) FILTER (WHERE {_DELAY_SQL} > 30) AS dropped_rows
FROM ev_registrations GROUP BY extract_month
"""
