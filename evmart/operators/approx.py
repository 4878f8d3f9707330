"""Estimates with stated error bounds, and a stratified sample.

These keep per-group state bounded (a HyperLogLog++ sketch, a quantile
summary, a counter per city) so they cost the same for a state holding a
third of all rows as for any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evmart.functions import lower_text, positive_digits
from evmart.operators.cleaning import REGISTRATION_DISTINCT_SQL
from evmart.operators.registry import ORDER_COLUMNS, current_registrations
from evmart.operators.sizing import broadcast_if_small

QUANTILE_ACCURACY = 100_000


def approx_distinct_vehicles_by_state(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct vehicles per state (HyperLogLog++, ~1% standard error)."""
    return (
        records.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.approx_count_distinct("dol_vehicle_id", rsd).cast("double").alias("est_vehicles"))
    )


def approx_range_quantiles_by_make(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of known electric range per manufacturer.

    ``percentile_approx`` returns one of the observed values with rank error
    at most ``n / accuracy``.
    """
    known = current.select(
        lower_text(F.col("make")).alias("manufacturer"),
        positive_digits(F.col("electric_range")).alias("_range"),
    ).where(F.col("_range").isNotNull())
    agg = known.groupBy("manufacturer").agg(
        F.count(F.lit(1)).alias("vehicles_with_range"),
        F.percentile_approx("_range", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "manufacturer",
        "vehicles_with_range",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
    )


def approx_top_cities(distinct_regs: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Cities holding at least ``min_share`` of all rows, with their row counts.

    Counting per city is a partial aggregation with one counter per city and
    task, which is as cheap as a sketch here and exact, so every estimate is
    within any error bound.
    """
    total = distinct_regs.agg(F.count(F.lit(1))).scalar()
    counts = distinct_regs.groupBy("city").agg(F.count(F.lit(1)).cast("double").alias("est_rows"))
    return counts.where(F.col("est_rows") >= total * F.lit(min_share))


def stratified_sample_by_state(records: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """The current records of about ``fraction`` of every state's vehicles, and at least one per state.

    Each vehicle gets a pseudo-random number from a seeded hash of its id (the
    same on every run and every task retry, and unrelated to its other
    values).  A state keeps the vehicles up to the ``fraction`` quantile of its
    own numbers, so its sample size is off by at most its number of vehicles
    over ``QUANTILE_ACCURACY``, and the smallest state keeps one.

    Vehicles are drawn from what orders their records and the state alone.  A drawn
    vehicle's current record is within its state's cut, so only records within
    theirs are shuffled with all their columns.
    """
    placed = current_registrations(records.select(*ORDER_COLUMNS, "state")).where(F.col("state").isNotNull())
    # quantiles are worked out in doubles, which hold 53 bits exactly
    draw = F.shiftright(F.xxhash64(F.col("dol_vehicle_id"), F.lit(seed)), 11)
    cuts = (
        placed.select("state", draw.alias("_draw"))
        .groupBy("state")
        .agg(F.percentile_approx("_draw", fraction, QUANTILE_ACCURACY).alias("_cut"))
    )
    cuts = broadcast_if_small(cuts)

    def within_cut(rows: DataFrame) -> DataFrame:
        return rows.join(cuts, on="state").where(draw <= F.col("_cut"))

    drawn = within_cut(placed).select("dol_vehicle_id")
    kept = within_cut(records).select(*records.columns).join(drawn, on="dol_vehicle_id")
    return current_registrations(kept.select(*records.columns))


# SQL statement of the heavy cities; the counts here are exact.
TOP_CITIES_SQL = f"""
WITH r AS ({REGISTRATION_DISTINCT_SQL})
SELECT city, CAST(count(*) AS DOUBLE) AS est_rows FROM r GROUP BY city
HAVING count(*) >= (SELECT count(*) FROM r) * 0.0025
"""
