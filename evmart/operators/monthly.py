"""Month-by-month accounts of the registry: each state's vehicle stock, and how extracts drift apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evmart.operators.registry import months_array
from evmart.operators.sizing import broadcast_if_small
from evmart.sources.tables import REGISTRATION_COLUMNS

COMPARED_COLUMNS = [c for c in REGISTRATION_COLUMNS if c not in ("dol_vehicle_id", "extract_month", "ingested_at")]


def state_fleet_balance(records: DataFrame) -> DataFrame:
    """Opening stock, first appearances, moves in and out, and closing stock per month and state.

    A vehicle stands where its latest landed record of the newest extract so far
    puts it (of records landed together, the least state, NULL last).  Only months in
    which a vehicle appears or moves are counted, so nothing is repeated for every
    month a vehicle stays; the months between are filled in per state afterwards.
    A NULL state is a state like any other.
    """
    month_end = F.min(F.struct((-F.unix_micros("ingested_at")).alias("landed"), F.isnull("state").alias("none"), "state"))
    stands = records.groupBy("dol_vehicle_id", "extract_month").agg(month_end.alias("last"))
    own = Window.partitionBy("dol_vehicle_id").orderBy("extract_month")
    steps = stands.select(
        "extract_month",
        F.col("last.state").alias("state"),
        F.lag("last.state").over(own).alias("left"),
        (F.row_number().over(own) == 1).alias("is_new"),
    ).where(F.col("is_new") | ~F.col("state").eqNullSafe(F.col("left")))
    flows = steps.groupBy("extract_month", "state", "left", "is_new").agg(F.count(F.lit(1)).alias("n"))

    zero, n, is_new = F.lit(0).cast("long"), F.col("n"), F.col("is_new")

    def side(state: str, new, moved_in, moved_out):
        return F.struct(
            F.col(state).alias("state"), new.alias("new_vehicles"), moved_in.alias("moved_in"), moved_out.alias("moved_out")
        )

    arrival = side("state", F.when(is_new, n).otherwise(zero), F.when(is_new, zero).otherwise(n), zero)
    both = F.when(is_new, F.array(arrival)).otherwise(F.array(arrival, side("left", zero, zero, n)))
    counts = ["new_vehicles", "moved_in", "moved_out"]
    changes = flows.select("extract_month", F.inline(both)).groupBy("extract_month", "state").agg(
        *[F.sum(c).alias(c) for c in counts]
    )

    by_month = Window.partitionBy("state").orderBy("extract_month")
    net = F.col("new_vehicles") + F.col("moved_in") - F.col("moved_out")
    stock = changes.select(
        F.col("extract_month").alias("since"),
        F.lead("extract_month").over(by_month).alias("until"),
        "state", *counts, net.alias("net"), F.sum(net).over(by_month).alias("closing_vehicles"),
    )
    changed = F.col("extract_month") == F.col("since")
    return (
        stock.select("*", F.explode(months_array(records)).alias("extract_month"))
        # a stock lasts until the state's next change
        .where("extract_month >= since AND (until IS NULL OR extract_month < until)")
        .select(
            "extract_month",
            "state",
            (F.col("closing_vehicles") - F.when(changed, F.col("net")).otherwise(0)).alias("opening_vehicles"),
            *[F.when(changed, F.col(c)).otherwise(zero).alias(c) for c in counts],
            "closing_vehicles",
        )
        .where("opening_vehicles > 0 OR closing_vehicles > 0")
    )


def extract_drift(records: DataFrame) -> DataFrame:
    """How far each column's values in an extract are from those of the extract before.

    ``drift`` is half the summed difference of the values' shares: 0 if all are equal, 1 if no
    value is common, NULL in the first month.  ``unseen_rows`` hold a value that no earlier
    month has.  Repeated rows count, and for drift NULL is a value like any other.

    Values are counted per month before they meet, so a frequent value costs
    one row per task and month.
    """
    months = records.groupBy("extract_month").agg(F.count(F.lit(1)).alias("rows"))
    months = months.withColumn("month", F.array_position(months_array(records), F.col("extract_month")))
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in COMPARED_COLUMNS])
    counted = (
        records.select("extract_month", F.inline(values))
        .groupBy("extract_month", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(broadcast_if_small(months), "extract_month")
        .withColumn("share", F.col("n") / F.col("rows"))
    )
    same_value = Window.partitionBy("column_name", "value").orderBy("month")
    before = F.when(F.lag("month").over(same_value) == F.col("month") - 1, F.lag("share").over(same_value))
    stays = F.coalesce(F.lead("month").over(same_value) == F.col("month") + 1, F.lit(False))
    compared = counted.select(
        "extract_month", "month", "rows", "column_name", "n", "share",
        F.abs(F.col("share") - F.coalesce(before, F.lit(0.0))).alias("change"),
        stays.alias("stays"),
        (F.col("value").isNotNull() & (F.row_number().over(same_value) == 1)).alias("unseen"),
    )
    by_column = compared.groupBy("extract_month", "month", "rows", "column_name").agg(
        F.sum(F.when(F.col("unseen"), F.col("n")).otherwise(0)).alias("unseen_rows"),
        F.sum("change").alias("change"),
        F.sum(F.when(F.col("stays"), 0.0).otherwise(F.col("share"))).alias("gone"),
    )
    # shares of values that the month before had and this one lacks
    gone_before = F.lag("gone").over(Window.partitionBy("column_name").orderBy("month"))
    return by_column.select(
        "extract_month", "column_name", "rows", "unseen_rows", ((F.col("change") + gone_before) / 2).alias("drift")
    )


# SQL statements for checking against DuckDB.

STATE_FLEET_BALANCE_SQL = """
WITH months AS (SELECT extract_month AS month, lag(extract_month) OVER (ORDER BY extract_month) AS before
                FROM (SELECT DISTINCT extract_month FROM ev_registrations)),
stands AS (
  SELECT m.month, r.dol_vehicle_id AS vehicle, r.state
  FROM months m JOIN ev_registrations r ON r.extract_month <= m.month
  QUALIFY row_number() OVER (PARTITION BY m.month, r.dol_vehicle_id
                             ORDER BY r.extract_month DESC, r.ingested_at DESC, r.state NULLS LAST) = 1),
pairs AS (SELECT n.month, n.vehicle, n.state AS now, o.vehicle IS NULL AS is_new, o.state AS old
          FROM stands n JOIN months m ON m.month = n.month
          LEFT JOIN stands o ON o.month = m.before AND o.vehicle = n.vehicle),
sides AS (
  SELECT month, now AS state, 0 AS opening, is_new::INT AS new,
         (NOT is_new AND now IS DISTINCT FROM old)::INT AS moved_in, 0 AS moved_out, 1 AS closing FROM pairs
  UNION ALL
  SELECT month, old, 1, 0, 0, (now IS DISTINCT FROM old)::INT, 0 FROM pairs WHERE NOT is_new)
SELECT month AS extract_month, state, sum(opening)::BIGINT AS opening_vehicles, sum(new)::BIGINT AS new_vehicles,
       sum(moved_in)::BIGINT AS moved_in, sum(moved_out)::BIGINT AS moved_out, sum(closing)::BIGINT AS closing_vehicles
FROM sides GROUP BY month, state
"""

_COLUMN_VALUES_SQL = " UNION ALL ".join(
    f"SELECT extract_month AS month, '{c}' AS column_name, {c} AS value FROM ev_registrations" for c in COMPARED_COLUMNS
)

EXTRACT_DRIFT_SQL = f"""
WITH v AS ({_COLUMN_VALUES_SQL}),
months AS (SELECT extract_month AS month, count(*) AS rows, lag(extract_month) OVER (ORDER BY extract_month) AS before
           FROM ev_registrations GROUP BY extract_month),
shares AS (SELECT v.month, column_name, value, count(*) AS n, count(*) / any_value(m.rows) AS share
           FROM v JOIN months m ON m.month = v.month GROUP BY v.month, column_name, value),
changes AS (
  SELECT month, column_name, value, share FROM shares
  UNION ALL
  SELECT m.month, column_name, value, -share FROM shares s JOIN months m ON m.before = s.month),
drifts AS (SELECT month, column_name, sum(abs(change)) / 2 AS drift
           FROM (SELECT month, column_name, value, sum(share) AS change FROM changes GROUP BY ALL) GROUP BY ALL),
firsts AS (SELECT column_name, value, min(month) AS month, arg_min(n, month) AS n
           FROM shares WHERE value IS NOT NULL GROUP BY ALL),
unseen AS (SELECT month, column_name, sum(n) AS n FROM firsts GROUP BY ALL)
SELECT d.month AS extract_month, d.column_name, m.rows, coalesce(u.n, 0)::BIGINT AS unseen_rows,
       CASE WHEN m.before IS NOT NULL THEN d.drift END AS drift
FROM drifts d JOIN months m ON m.month = d.month
LEFT JOIN unseen u ON u.month = d.month AND u.column_name = d.column_name
"""
