"""Audits of the raw registration extract: repeats, malformed fields, ambiguous keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evmart.functions import fold_spelling, has_edge_space, point_lat, point_lon, usable_point
from evmart.functions.geo import haversine_term, term_to_km
from evmart.operators.fleet import BEV, PHEV
from evmart.operators.registry import CURRENT_REGISTRATIONS_SQL
from evmart.operators.sizing import broadcast_if_small
from evmart.sources.tables import REGISTRATION_COLUMNS


def duplicate_registration_report(records: DataFrame) -> DataFrame:
    """Rows delivered more than once (all columns equal, NULLs equal) and their copies.

    Few rows have copies, so counting before the shuffle would only hold nearly every
    row of a file in memory.  Rows are dealt out first and counted after it.
    """
    return (
        records.repartition(*records.columns).groupBy(*records.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def vin_prefix_collisions(records: DataFrame) -> DataFrame:
    """VIN prefixes held by several vehicles, which deduplication would merge.

    Counted in two steps (prefix and vehicle first), so a common prefix is
    pre-aggregated before it meets its other vehicles.
    """
    per_vehicle = records.groupBy("vin_1_10", "dol_vehicle_id").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_vehicle.groupBy("vin_1_10")
        .agg(F.count(F.lit(1)).alias("vehicles"), F.sum("_rows").alias("rows"))
        .where(F.col("vehicles") >= 2)
    )


def _digits(c: Column, n: str) -> Column:
    return c.rlike(rf"^[0-9]{{{n}}}\z")


def _location_ok(c: Column) -> Column:
    lon, lat = point_lon(c), point_lat(c)
    return usable_point(c) & lon.between(-180, 180) & lat.between(-90, 90)


def validity_rules(state_known: Column) -> dict[str, Column]:
    """Rule per column that has one: True when a non-NULL raw value is well formed."""
    c = F.col
    return {
        "county": ~has_edge_space(c("county")),
        "city": ~has_edge_space(c("city")),
        "state": state_known,
        "postal_code": _digits(c("postal_code"), "5"),
        "model_year": _digits(c("model_year"), "4"),
        "make": ~has_edge_space(c("make")),
        "model": ~has_edge_space(c("model")),
        "electric_vehicle_type": c("electric_vehicle_type").isin(BEV, PHEV),
        "electric_range": _digits(c("electric_range"), "1,"),
        "base_msrp": _digits(c("base_msrp"), "1,"),
        "legislative_district": _digits(c("legislative_district"), "1,"),
        "vehicle_location": _location_ok(c("vehicle_location")),
        "census_tract": _digits(c("census_tract"), "11"),
        "extract_month": c("extract_month").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z"),
    }


def field_validity_audit(records: DataFrame, codes: DataFrame) -> DataFrame:
    """NULL and malformed values per column, counted in one pass over the extract.

    A state is valid when it is a code of ``codes``; the code list is a small
    dimension, broadcast after a size check.
    """
    known = codes.select(F.col("code").alias("_code")).distinct().withColumn("_known", F.lit(True))
    flagged = records.join(broadcast_if_small(known), records["state"] == known["_code"], "left")
    rules = validity_rules(F.coalesce(F.col("_known"), F.lit(False)))
    aggs = []
    for name in REGISTRATION_COLUMNS:
        col = F.col(name)
        aggs.append(F.count_if(col.isNull()).alias(f"{name}__null"))
        rule = rules.get(name)
        invalid = F.count_if(col.isNotNull() & ~rule) if rule is not None else F.lit(0).cast("bigint")
        aggs.append(invalid.alias(f"{name}__invalid"))
    wide = flagged.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__null`, `{n}__invalid`" for n in REGISTRATION_COLUMNS)
    return wide.selectExpr(
        f"stack({len(REGISTRATION_COLUMNS)}, {stack}) AS (column_name, null_rows, invalid_rows)"
    )


def spelling_variants(records: DataFrame) -> DataFrame:
    """Raw make and model spellings that fold to the same text.

    Rows are counted per raw spelling first; only those distinct spellings go
    through the Unicode folding function, and each folded group lists a few
    spellings at most.
    """
    values = records.select(
        F.explode(
            F.array(
                F.struct(F.lit("make").alias("kind"), F.col("make").alias("value")),
                F.struct(F.lit("model").alias("kind"), F.col("model").alias("value")),
            )
        ).alias("_kv")
    ).select("_kv.kind", "_kv.value").where(F.col("value").isNotNull())
    per_spelling = values.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("_rows"))
    folded = per_spelling.withColumn("norm", fold_spelling(F.col("value")))
    return (
        folded.groupBy("kind", "norm")
        .agg(F.array_sort(F.collect_list("value")).alias("spellings"), F.sum("_rows").alias("rows"))
        .where(F.size("spellings") >= 2)
    )


def reference_points(population: DataFrame, codes: DataFrame) -> DataFrame:
    """One reference point per state code: the population row's lat/long, exact name match."""
    number = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
    pts = population.where(F.col("lat").rlike(number) & F.col("long").rlike(number)).select(
        "state_name", F.col("lat").cast("double").alias("lat"), F.col("long").cast("double").alias("lon")
    )
    return pts.join(codes.select("state_name", "code"), on="state_name").select("code", "lat", "lon").distinct()


def location_state_mismatch(current: DataFrame, population: DataFrame, codes: DataFrame) -> DataFrame:
    """Vehicles whose location lies nearer another state's reference point than their own.

    The reference points (one per state) travel as a single array computed in
    a scalar subquery, with their radians and cosines precomputed, and each
    vehicle scans it inside generated code: no join, no shuffle of the
    vehicle rows.  Points are compared by the haversine term, which grows with
    distance, so the arc sine is taken only for the two distances reported.
    A vehicle is flagged only when another state's
    point is strictly nearer than its own; among equally near other points
    the least code is reported.
    """
    pts = reference_points(population, codes).select(
        "code", F.radians("lat").alias("phi"), F.radians("lon").alias("lmb"), F.cos(F.radians("lat")).alias("cphi")
    )
    points_array = pts.agg(F.collect_list(F.struct("code", "phi", "lmb", "cphi"))).scalar()
    loc = current.where(F.col("state").isNotNull() & usable_point(F.col("vehicle_location"))).select(
        "dol_vehicle_id", "state",
        F.radians(point_lat(F.col("vehicle_location"))).alias("_phi"),
        F.radians(point_lon(F.col("vehicle_location"))).alias("_lmb"),
    ).withColumn("_cphi", F.cos("_phi"))
    # the subquery is projected into a column first: Spark evaluates subqueries
    # outside higher-order functions only
    with_points = loc.withColumn("_pts", points_array)
    with_terms = with_points.withColumn(
        "_d",
        F.transform(
            F.col("_pts"),
            lambda p: F.struct(
                haversine_term(
                    F.col("_phi"), F.col("_lmb"), F.col("_cphi"), p["phi"], p["lmb"], p["cphi"]
                ).alias("h"),
                p["code"].alias("code"),
            ),
        ),
    )
    nearest = F.array_min(F.col("_d"))
    own = F.array_min(F.transform(F.filter(F.col("_d"), lambda d: d["code"] == F.col("state")), lambda d: d["h"]))
    out = with_terms.select(
        F.struct(
            "dol_vehicle_id", "state",
            nearest["code"].alias("nearest_code"), nearest["h"].alias("_near_h"), own.alias("_own_h"),
        ).alias("_row")
    )
    # a one-row-per-row generate stops the filter below from being pushed into the
    # projection, which would evaluate the term array once per reference to it
    rows = out.select(F.inline(F.array("_row")))
    # a point shared with the vehicle's own state at the same distance is not a mismatch
    strictly_nearer = F.col("_own_h").isNull() | (F.col("_near_h") < F.col("_own_h"))
    flagged = rows.where(
        F.col("nearest_code").isNotNull() & (F.col("nearest_code") != F.col("state")) & strictly_nearer
    )
    return flagged.select(
        "dol_vehicle_id", "state", "nearest_code",
        term_to_km(F.col("_near_h")).alias("nearest_km"), term_to_km(F.col("_own_h")).alias("own_km"),
    )


# SQL statements for checking against DuckDB.

DUPLICATES_SQL = """
SELECT *, count(*) AS copies FROM ev_registrations GROUP BY ALL HAVING count(*) > 1
"""

VIN_COLLISIONS_SQL = """
SELECT vin_1_10, count(DISTINCT dol_vehicle_id) AS vehicles, count(*) AS rows
FROM ev_registrations GROUP BY vin_1_10 HAVING count(DISTINCT dol_vehicle_id) >= 2
"""

SPELLING_VARIANTS_SQL = r"""
WITH v AS (SELECT 'make' AS kind, make AS value FROM ev_registrations WHERE make IS NOT NULL
           UNION ALL SELECT 'model', model FROM ev_registrations WHERE model IS NOT NULL),
n AS (SELECT kind, value, regexp_replace(trim(lower(nfc_normalize(value))), '\s+', ' ', 'g') AS norm FROM v)
SELECT kind, norm, list_sort(list_distinct(list(value))) AS spellings, count(*) AS rows
FROM n GROUP BY kind, norm HAVING count(DISTINCT value) >= 2
"""

LOCATION_MISMATCH_SQL = f"""
WITH pts AS (
  SELECT DISTINCT c.code, CAST(p.lat AS DOUBLE) AS lat, CAST(p.long AS DOUBLE) AS lon
  FROM state_population p JOIN state_codes c ON c.state_name = p.state_name
  WHERE regexp_full_match(p.lat, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
    AND regexp_full_match(p.long, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')),
loc AS (
  SELECT dol_vehicle_id, state,
         CAST(regexp_extract(vehicle_location, '^POINT \\(([^ ]+) ([^ )]+)\\)$', 2) AS DOUBLE) AS vlat,
         CAST(regexp_extract(vehicle_location, '^POINT \\(([^ ]+) ([^ )]+)\\)$', 1) AS DOUBLE) AS vlon
  FROM ({CURRENT_REGISTRATIONS_SQL}) cur
  WHERE state IS NOT NULL AND regexp_full_match(vehicle_location,
        'POINT \\(([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)) ([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+))\\)')),
d AS (
  SELECT l.dol_vehicle_id, l.state, p.code,
         2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0,
           pow(sin(radians(p.lat - l.vlat) / 2), 2)
           + cos(radians(l.vlat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - l.vlon) / 2), 2))))) AS km
  FROM loc l, pts p),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY km, code) AS rn,
                  min(km) FILTER (WHERE code = state) OVER (PARTITION BY dol_vehicle_id) AS own_km FROM d)
SELECT dol_vehicle_id, state, code AS nearest_code, km AS nearest_km, own_km FROM ranked
WHERE rn = 1 AND code <> state AND (own_km IS NULL OR km < own_km)
"""


def _validity_sql() -> str:
    edge = r"regexp_matches({c}, '^\s|\s$')"
    digits = "NOT regexp_full_match({c}, '[0-9]{n}')"
    num = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
    invalid = {
        "county": edge, "city": edge, "make": edge, "model": edge,
        "state": "{c} NOT IN (SELECT code FROM state_codes)",
        "postal_code": digits.replace("{n}", "{{5}}"),
        "model_year": digits.replace("{n}", "{{4}}"),
        "census_tract": digits.replace("{n}", "{{11}}"),
        "electric_range": digits.replace("{n}", "+"),
        "base_msrp": digits.replace("{n}", "+"),
        "legislative_district": digits.replace("{n}", "+"),
        "electric_vehicle_type": f"{{c}} NOT IN ('{BEV}', '{PHEV}')",
        "vehicle_location": (
            f"NOT coalesce(regexp_full_match({{c}}, 'POINT \\(({num}) ({num})\\)') AND "
            f"CAST(regexp_extract({{c}}, '^POINT \\(([^ ]+) ', 1) AS DOUBLE) BETWEEN -180 AND 180 AND "
            f"CAST(regexp_extract({{c}}, ' ([^ )]+)\\)$', 1) AS DOUBLE) BETWEEN -90 AND 90, false)"
        ),
        "extract_month": "NOT regexp_full_match({c}, '[0-9]{{4}}-(0[1-9]|1[0-2])')",
    }
    parts = []
    for c in REGISTRATION_COLUMNS:
        rule = invalid.get(c)
        bad = f"count(*) FILTER (WHERE {c} IS NOT NULL AND {rule.format(c=c)})" if rule else "CAST(0 AS BIGINT)"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, {bad} AS invalid_rows "
            "FROM ev_registrations"
        )
    return " UNION ALL ".join(parts)


FIELD_VALIDITY_SQL = _validity_sql()

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM ev_registrations"
