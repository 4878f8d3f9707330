"""Reports over the current registration table (one row per vehicle).

All of these are single hash aggregations (partial per task, final after a
shuffle of one row per group and task), so a state holding a large share of
the fleet adds no skew.  Shares within a group use a window over the
already-aggregated counts, never over vehicle rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evmart.functions import lower_text, point_lat, point_lon, positive_digits, usable_point
from evmart.operators.registry import CURRENT_REGISTRATIONS_SQL
from evmart.operators.states import STATE_POPULATION_SHARE_SQL

BEV = "Battery Electric Vehicle (BEV)"
PHEV = "Plug-in Hybrid Electric Vehicle (PHEV)"


def _n() -> Column:
    return F.count(F.lit(1))


def ev_per_capita_by_state(current: DataFrame, share: DataFrame) -> DataFrame:
    """Vehicles per state and per 100,000 residents of that state."""
    vehicles = current.where(F.col("state").isNotNull()).groupBy("state").agg(_n().alias("vehicles"))
    population = (
        share.where(F.col("code").isNotNull())
        .groupBy(F.col("code").alias("state"))
        .agg(F.max("population").alias("population"))
    )
    joined = vehicles.join(population, on="state", how="left")
    per_100k = F.when(F.col("population") > 0, F.col("vehicles") * F.lit(100000.0) / F.col("population"))
    return joined.select("state", "vehicles", "population", per_100k.alias("per_100k"))


def distribution_by_make_model(current: DataFrame) -> DataFrame:
    """Vehicles per (manufacturer, model) and each pair's share of all current vehicles."""
    total = current.agg(_n()).scalar()
    counts = current.groupBy(
        lower_text(F.col("make")).alias("manufacturer"), lower_text(F.col("model")).alias("model_name")
    ).agg(_n().alias("vehicles"))
    return counts.withColumn("share_pct", F.col("vehicles") / total * F.lit(100.0))


def ev_type_by_state(current: DataFrame) -> DataFrame:
    """Battery and plug-in hybrid vehicles per state, with the battery share."""
    t = F.col("electric_vehicle_type")
    counts = current.where(F.col("state").isNotNull()).groupBy("state").agg(
        F.count_if(t == BEV).alias("bev"),
        F.count_if(t == PHEV).alias("phev"),
        F.count_if(t.isNull() | ~t.isin(BEV, PHEV)).alias("other"),
    )
    share = F.when((F.col("bev") + F.col("phev")) > 0, F.col("bev") / (F.col("bev") + F.col("phev")))
    return counts.withColumn("bev_share", share)


def place_rollup(current: DataFrame) -> DataFrame:
    """Vehicles at four place levels at once: all, state, county, city.

    One ROLLUP aggregation; ``grouping_id`` tells a rolled-up NULL from a NULL
    county or city that is a group of its own.
    """
    rolled = current.where(F.col("state").isNotNull()).rollup("state", "county", "city").agg(
        _n().alias("vehicles"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    )
    return rolled.select(level.cast("int").alias("level"), "state", "county", "city", "vehicles")


def utility_names(column: Column) -> Column:
    """Distinct non-empty names of a ``||``-separated utility list, kept exactly."""
    parts = F.split(column, r"\|\|", -1)
    return F.array_distinct(F.filter(parts, lambda x: x != F.lit("")))


def registrations_by_utility(current: DataFrame) -> DataFrame:
    """Vehicles served by each utility, and those for which it is the only one named."""
    names = current.where(F.col("electric_utility").isNotNull()).select(
        utility_names(F.col("electric_utility")).alias("_names")
    )
    exploded = names.select(F.explode("_names").alias("utility"), (F.size("_names") == 1).alias("_sole"))
    return exploded.groupBy("utility").agg(_n().alias("vehicles"), F.count_if("_sole").alias("sole_provider"))


def legislative_district_counts(current: DataFrame) -> DataFrame:
    return (
        current.where(F.col("legislative_district").isNotNull())
        .groupBy("state", "legislative_district")
        .agg(_n().alias("vehicles"), F.count_if(F.col("electric_vehicle_type") == BEV).alias("bev"))
    )


def postal_code_counts(current: DataFrame) -> DataFrame:
    """Vehicles and distinct cities per (state, postal code).

    The distinct count is a two-step aggregation (state, postal code, city
    first), which is what Catalyst plans for a single COUNT DISTINCT too.
    """
    return current.groupBy("state", "postal_code").agg(
        _n().alias("vehicles"), F.countDistinct("city").alias("cities")
    )


def county_location_extent(current: DataFrame) -> DataFrame:
    """Bounding box and mean position of located vehicles per (state, county)."""
    located = current.where(usable_point(F.col("vehicle_location"))).select(
        "state", "county",
        point_lat(F.col("vehicle_location")).alias("_lat"),
        point_lon(F.col("vehicle_location")).alias("_lon"),
    )
    return located.groupBy("state", "county").agg(
        _n().alias("located_vehicles"),
        F.min("_lat").alias("min_lat"), F.max("_lat").alias("max_lat"),
        F.min("_lon").alias("min_lon"), F.max("_lon").alias("max_lon"),
        F.avg("_lat").alias("mean_lat"), F.avg("_lon").alias("mean_lon"),
    )


def electric_range_by_make(current: DataFrame) -> DataFrame:
    """Known electric range per (manufacturer, vehicle type); '0' means not researched."""
    known = current.select(
        lower_text(F.col("make")).alias("manufacturer"),
        "electric_vehicle_type",
        positive_digits(F.col("electric_range")).alias("_range"),
    ).where(F.col("_range").isNotNull())
    return known.groupBy("manufacturer", "electric_vehicle_type").agg(
        _n().alias("vehicles_with_range"),
        F.min("_range").alias("min_range"),
        F.max("_range").alias("max_range"),
        F.avg("_range").alias("avg_range"),
    )


def msrp_by_model(current: DataFrame) -> DataFrame:
    """Known list prices per (manufacturer, model), with the exact median.

    ``median`` keeps one counter per distinct price in a group, not one entry
    per vehicle, so a popular model costs memory only for its price points.
    """
    priced = current.select(
        lower_text(F.col("make")).alias("manufacturer"),
        lower_text(F.col("model")).alias("model_name"),
        positive_digits(F.col("base_msrp"), "bigint").alias("_msrp"),
    ).where(F.col("_msrp").isNotNull())
    return priced.groupBy("manufacturer", "model_name").agg(
        _n().alias("priced_vehicles"),
        F.min("_msrp").alias("min_msrp"),
        F.max("_msrp").alias("max_msrp"),
        F.avg("_msrp").alias("avg_msrp"),
        F.median("_msrp").cast("double").alias("median_msrp"),
    )


def cafv_eligibility_by_state(current: DataFrame) -> DataFrame:
    counts = current.groupBy("state", "cafv_eligibility").agg(_n().alias("vehicles"))
    state_total = F.sum("vehicles").over(Window.partitionBy("state"))
    return counts.withColumn("share_of_state", F.col("vehicles") / state_total)


# SQL statements over the current table, for checking against DuckDB.

_CUR = f"({CURRENT_REGISTRATIONS_SQL}) cur"
_POINT_SQL = r"'^POINT \(([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)) ([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\)$'"
_KNOWN_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]+') AND TRY_CAST({c} AS DECIMAL(38,0)) > 0 "
    "THEN TRY_CAST({c} AS {t}) END"
)

EV_PER_CAPITA_SQL = f"""
WITH v AS (SELECT state, count(*) AS vehicles FROM {_CUR} WHERE state IS NOT NULL GROUP BY state),
p AS (SELECT code, max(population) AS population FROM ({STATE_POPULATION_SHARE_SQL}) s
      WHERE code IS NOT NULL GROUP BY code)
SELECT v.state, v.vehicles, p.population,
       CASE WHEN p.population > 0 THEN v.vehicles * 100000.0 / p.population END AS per_100k
FROM v LEFT JOIN p ON p.code = v.state
"""

MAKE_MODEL_SQL = f"""
SELECT lower(make) AS manufacturer, lower(model) AS model_name, count(*) AS vehicles,
       count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM {_CUR}) * 100 AS share_pct
FROM {_CUR} GROUP BY lower(make), lower(model)
"""

EV_TYPE_BY_STATE_SQL = f"""
SELECT state,
       count(*) FILTER (WHERE electric_vehicle_type = '{BEV}') AS bev,
       count(*) FILTER (WHERE electric_vehicle_type = '{PHEV}') AS phev,
       count(*) FILTER (WHERE electric_vehicle_type IS NULL OR electric_vehicle_type NOT IN ('{BEV}', '{PHEV}')) AS other,
       CASE WHEN count(*) FILTER (WHERE electric_vehicle_type IN ('{BEV}', '{PHEV}')) > 0
            THEN count(*) FILTER (WHERE electric_vehicle_type = '{BEV}')
                 / CAST(count(*) FILTER (WHERE electric_vehicle_type IN ('{BEV}', '{PHEV}')) AS DOUBLE) END AS bev_share
FROM {_CUR} WHERE state IS NOT NULL GROUP BY state
"""

PLACE_ROLLUP_SQL = f"""
SELECT CAST(CASE grouping(state, county, city) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS level,
       state, county, city, count(*) AS vehicles
FROM {_CUR} WHERE state IS NOT NULL GROUP BY ROLLUP (state, county, city)
"""

UTILITY_SQL = f"""
WITH n AS (SELECT list_distinct(list_filter(string_split(electric_utility, '||'), lambda x: x <> '')) AS names
           FROM {_CUR} WHERE electric_utility IS NOT NULL)
SELECT utility, count(*) AS vehicles, count(*) FILTER (WHERE sole) AS sole_provider
FROM (SELECT unnest(names) AS utility, len(names) = 1 AS sole FROM n) GROUP BY utility
"""

DISTRICT_SQL = f"""
SELECT state, legislative_district, count(*) AS vehicles,
       count(*) FILTER (WHERE electric_vehicle_type = '{BEV}') AS bev
FROM {_CUR} WHERE legislative_district IS NOT NULL GROUP BY state, legislative_district
"""

POSTAL_SQL = f"""
SELECT state, postal_code, count(*) AS vehicles, count(DISTINCT city) AS cities
FROM {_CUR} GROUP BY state, postal_code
"""

LOCATION_EXTENT_SQL = f"""
WITH p AS (SELECT state, county,
                  CAST(regexp_extract(vehicle_location, {_POINT_SQL}, 2) AS DOUBLE) AS lat,
                  CAST(regexp_extract(vehicle_location, {_POINT_SQL}, 1) AS DOUBLE) AS lon
           FROM {_CUR} WHERE regexp_matches(vehicle_location, {_POINT_SQL}))
SELECT state, county, count(*) AS located_vehicles, min(lat) AS min_lat, max(lat) AS max_lat,
       min(lon) AS min_lon, max(lon) AS max_lon, avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM p GROUP BY state, county
"""

RANGE_BY_MAKE_SQL = f"""
WITH k AS (SELECT lower(make) AS manufacturer, electric_vehicle_type,
                  {_KNOWN_SQL.format(c="electric_range", t="INTEGER")} AS r FROM {_CUR})
SELECT manufacturer, electric_vehicle_type, count(*) AS vehicles_with_range, min(r) AS min_range,
       max(r) AS max_range, avg(r) AS avg_range
FROM k WHERE r IS NOT NULL GROUP BY manufacturer, electric_vehicle_type
"""

MSRP_SQL = f"""
WITH k AS (SELECT lower(make) AS manufacturer, lower(model) AS model_name,
                  {_KNOWN_SQL.format(c="base_msrp", t="BIGINT")} AS m FROM {_CUR})
SELECT manufacturer, model_name, count(*) AS priced_vehicles, min(m) AS min_msrp, max(m) AS max_msrp,
       avg(m) AS avg_msrp, CAST(quantile_cont(m, 0.5) AS DOUBLE) AS median_msrp
FROM k WHERE m IS NOT NULL GROUP BY manufacturer, model_name
"""

CAFV_SQL = f"""
SELECT state, cafv_eligibility, count(*) AS vehicles,
       count(*) / CAST(sum(count(*)) OVER (PARTITION BY state) AS DOUBLE) AS share_of_state
FROM {_CUR} GROUP BY state, cafv_eligibility
"""
