"""Count reports over the enriched and cleaned tables.

Counting is a two-phase hash aggregation (partial counts per task, then a
shuffle of one row per group and task), so a state or city holding a large
share of all rows costs no more than any other group.  Shares of a total use a
scalar subquery rather than an unpartitioned window, which would pull every
row into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evmart.operators.cleaning import REGISTRATION_DISTINCT_SQL, VEHICLE_CATALOG_SQL
from evmart.operators.enrich import CITY_ENRICHMENT_SQL, COUNTY_ENRICHMENT_SQL
from evmart.operators.states import STATE_POPULATION_SHARE_SQL


def group_count(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Rows per key combination; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sort_desc(df: DataFrame, col: str, keys: list[str]) -> DataFrame:
    """Largest ``col`` first; ties broken by the keys ascending with NULLs last."""
    return df.orderBy(F.col(col).desc(), *[F.col(k).asc_nulls_last() for k in keys])


def top_n(df: DataFrame, col: str, keys: list[str], n: int) -> DataFrame:
    """The first ``n`` rows of :func:`sort_desc` (a take-ordered, not a full sort)."""
    return sort_desc(df, col, keys).limit(n)


def share_of_total(part: Column, df_total: DataFrame, total_col: str) -> Column:
    """``part`` divided by the scalar total of ``df_total``."""
    total = df_total.agg(F.sum(total_col)).scalar()
    return F.try_divide(part.cast("double"), total.cast("double"))


def distribution_by_state(enriched: DataFrame) -> DataFrame:
    """Enriched rows per (state, ratio), largest first; ratio is a share of people."""
    return sort_desc(group_count(enriched, ["state", "ratio"]), "count", ["state", "ratio"])


def distribution_by_city(enriched: DataFrame) -> DataFrame:
    """Enriched rows per city, largest first; same-named cities of different states merge."""
    return sort_desc(group_count(enriched, ["city"]), "count", ["city"])


def county_distribution(county_enriched: DataFrame) -> DataFrame:
    """County-level enriched rows per (state, county), fan-out included."""
    return group_count(county_enriched, ["state", "county"])


def top_cities_preview(city_report: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest cities with their position (count desc, then city by code point)."""
    head = top_n(city_report, "count", ["city"], n)
    order = Window.orderBy(F.col("count").desc(), F.col("city").asc_nulls_last())
    return head.select(F.row_number().over(order).alias("position"), "city", "count")


def vehicle_vs_population_share(state_report: DataFrame) -> DataFrame:
    """Each state's share of enriched rows beside its share of people."""
    share = share_of_total(F.col("count"), state_report, "count") * F.lit(100.0)
    return state_report.select(
        "state", "ratio", "count", share.alias("vehicle_share")
    ).withColumn("gap", F.col("vehicle_share") - F.col("ratio"))


def distribution_by_category_fuel(city_enriched: DataFrame) -> DataFrame:
    return group_count(city_enriched, ["category", "fuel"], "rows")


def distribution_by_model_year(distinct_regs: DataFrame) -> DataFrame:
    return group_count(distinct_regs, ["model_year", "electric_vehicle_type"], "rows")


def ranked_within_state(counts: DataFrame, value: str) -> Column:
    """``1 + number of groups of the same state with a strictly greater value``."""
    return F.rank().over(Window.partitionBy("state").orderBy(F.col(value).desc()))


def top_models_per_state(distinct_regs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most registered (manufacturer, model_name) pairs per state, ties kept.

    Counting happens first, so the window sorts one row per pair, not one per
    registration.
    """
    counts = group_count(distinct_regs, ["state", "manufacturer", "model_name"], "rows")
    ranked = counts.withColumn("rank", ranked_within_state(counts, "rows"))
    return ranked.where(F.col("rank") <= k)


def city_rank_within_state(distinct_regs: DataFrame) -> DataFrame:
    """Each city's rank in its state by rows, and its share of the state's rows."""
    counts = group_count(distinct_regs, ["state", "city"], "rows")
    state_total = F.sum("rows").over(Window.partitionBy("state"))
    return counts.select(
        "state",
        "city",
        "rows",
        ranked_within_state(counts, "rows").alias("rank"),
        (F.col("rows") / state_total).alias("share_of_state"),
    )


def catalog_fanout_keys(catalog: DataFrame, distinct_regs: DataFrame) -> DataFrame:
    """Catalog keys with several specifications and the rows they add to the enrichment."""
    keys = ["model_name", "year", "manufacturer"]
    specs = group_count(catalog, keys, "specs").where(F.col("specs") >= 2)
    regs = group_count(
        distinct_regs.select("model_name", F.col("model_year").alias("year"), "manufacturer"),
        keys,
        "registrations",
    )
    joined = specs.join(regs, on=keys, how="left").fillna(0, subset=["registrations"])
    return joined.select(
        *keys,
        "specs",
        "registrations",
        (F.col("registrations") * (F.col("specs") - 1)).alias("extra_rows"),
    )


def with_match_counts(
    distinct_regs: DataFrame, share: DataFrame, catalog: DataFrame, keys: list[str]
) -> DataFrame:
    """Registrations counted per ``keys`` and join key, with how many state shares and catalog entries each finds.

    Counting comes first (a partial aggregation), so the joins see one row per
    group; the two sides are bounded by the number of states and of catalog keys.
    """
    join_keys = ["state", "model_name", "model_year", "manufacturer"]
    groups = list(dict.fromkeys(keys + join_keys))
    regs = group_count(distinct_regs, groups, "registrations")
    shares = group_count(share.where("code IS NOT NULL").select(F.col("code").alias("state")), ["state"], "state_shares")
    specs = group_count(catalog.withColumnRenamed("year", "model_year"), join_keys[1:], "catalog_entries")
    joined = regs.join(shares, on="state", how="left").join(specs, on=join_keys[1:], how="left")
    return joined.select(*groups, "registrations", "state_shares", "catalog_entries").fillna(
        0, ["state_shares", "catalog_entries"]
    )


def enrichment_counts(
    distinct_regs: DataFrame, share: DataFrame, catalog: DataFrame, keys: list[str]
) -> DataFrame:
    """Rows the city-level table holds per ``keys`` group, without building the table.

    Each distinct registration yields max(1, matching share rows) x max(1,
    matching catalog rows) enriched rows; the catalog fan-out is never materialised.
    """
    matched = with_match_counts(distinct_regs, share, catalog, keys)
    repeats = [F.greatest(F.col(c), F.lit(1)) for c in ("state_shares", "catalog_entries")]
    return matched.groupBy(*keys).agg(F.sum(F.col("registrations") * repeats[0] * repeats[1]).alias("rows"))


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """Distinct (manufacturer, model_name, model_year) keys of the catalog."""
    return catalog.select(
        "manufacturer", "model_name", F.col("year").alias("model_year")
    ).distinct()


def unmatched_registrations(distinct_regs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cleaned registration keys with no catalog entry, and their row counts."""
    keys = ["manufacturer", "model_name", "model_year"]
    counts = group_count(distinct_regs, keys, "rows")
    return counts.join(catalog_keys(catalog), on=keys, how="left_anti")


def catalog_coverage_by_make(distinct_regs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per manufacturer, registrations that find at least one catalog entry."""
    keys = ["manufacturer", "model_name", "model_year"]
    counts = group_count(distinct_regs, keys, "rows")
    flagged = counts.join(
        catalog_keys(catalog).withColumn("_hit", F.lit(True)), on=keys, how="left"
    )
    per_make = flagged.groupBy("manufacturer").agg(
        F.sum("rows").alias("registrations"),
        F.sum(F.when(F.col("_hit"), F.col("rows")).otherwise(0)).alias("matched"),
    )
    return per_make.withColumn("match_rate", F.col("matched") / F.col("registrations"))


def unmatched_state_codes(distinct_regs: DataFrame, share: DataFrame, codes: DataFrame) -> DataFrame:
    """Registration state values with no population share, and the rows they affect."""
    counts = group_count(distinct_regs, ["state"], "rows")
    shared = share.where(F.col("code").isNotNull()).select(F.col("code").alias("state")).distinct()
    known = codes.select(F.col("code").alias("state")).distinct().withColumn("in_state_codes", F.lit(True))
    missing = counts.join(shared, on="state", how="left_anti")
    return missing.join(known, on="state", how="left").select(
        "state", "rows", F.coalesce("in_state_codes", F.lit(False)).alias("in_state_codes")
    )


# SQL statements of the reports, for checking against DuckDB.

ENRICHMENT_COUNTS_SQL = f"""
SELECT state, manufacturer, model_name, count(*) AS rows FROM ({CITY_ENRICHMENT_SQL}) e
GROUP BY state, manufacturer, model_name
"""

RAW_ROW_COUNTS_SQL = """
SELECT 'ev_registrations' AS table_name, count(*) AS rows FROM ev_registrations
UNION ALL SELECT 'vehicle_specs', count(*) FROM vehicle_specs
UNION ALL SELECT 'state_population', count(*) FROM state_population
UNION ALL SELECT 'state_codes', count(*) FROM state_codes
"""

REGISTRATIONS_BY_STATE_SQL = "SELECT state, count(*) AS count FROM ev_registrations GROUP BY state"

MISSING_REQUIRED_SQL = """
SELECT * FROM ev_registrations
WHERE state IS NULL OR model_year IS NULL OR make IS NULL OR model IS NULL
"""

STATE_DISTRIBUTION_SQL = f"""
SELECT state, ratio, count(*) AS count FROM ({CITY_ENRICHMENT_SQL}) e GROUP BY state, ratio
"""

CITY_DISTRIBUTION_SQL = f"""
SELECT city, count(*) AS count FROM ({CITY_ENRICHMENT_SQL}) e GROUP BY city
"""

COUNTY_DISTRIBUTION_SQL = f"""
SELECT state, county, count(*) AS count FROM ({COUNTY_ENRICHMENT_SQL}) e GROUP BY state, county
"""

TOP_CITIES_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, city ASC NULLS LAST) AS INTEGER) AS position,
       city, count
FROM ({CITY_DISTRIBUTION_SQL}) r
ORDER BY count DESC, city ASC NULLS LAST
LIMIT 20
"""

CORE_NULL_ROWS_SQL = f"""
SELECT * FROM ({COUNTY_ENRICHMENT_SQL}) e
WHERE state IS NULL OR model_name IS NULL OR manufacturer IS NULL
"""

VEHICLE_VS_POPULATION_SHARE_SQL = f"""
SELECT state, ratio, count,
       count / (SELECT CAST(sum(count) AS DOUBLE) FROM ({STATE_DISTRIBUTION_SQL}) t) * 100 AS vehicle_share,
       count / (SELECT CAST(sum(count) AS DOUBLE) FROM ({STATE_DISTRIBUTION_SQL}) t) * 100 - ratio AS gap
FROM ({STATE_DISTRIBUTION_SQL}) r
"""

CATEGORY_FUEL_SQL = f"""
SELECT category, fuel, count(*) AS rows FROM ({CITY_ENRICHMENT_SQL}) e GROUP BY category, fuel
"""

MODEL_YEAR_SQL = f"""
SELECT model_year, electric_vehicle_type, count(*) AS rows
FROM ({REGISTRATION_DISTINCT_SQL}) r GROUP BY model_year, electric_vehicle_type
"""

TOP_MODELS_PER_STATE_SQL = f"""
SELECT * FROM (
  SELECT state, manufacturer, model_name, count(*) AS rows,
         CAST(rank() OVER (PARTITION BY state ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM ({REGISTRATION_DISTINCT_SQL}) r GROUP BY state, manufacturer, model_name
) t WHERE rank <= 5
"""

CITY_RANK_SQL = f"""
SELECT state, city, count(*) AS rows,
       CAST(rank() OVER (PARTITION BY state ORDER BY count(*) DESC) AS INTEGER) AS rank,
       count(*) / CAST(sum(count(*)) OVER (PARTITION BY state) AS DOUBLE) AS share_of_state
FROM ({REGISTRATION_DISTINCT_SQL}) r GROUP BY state, city
"""

CATALOG_FANOUT_SQL = f"""
WITH catalog AS ({VEHICLE_CATALOG_SQL}), regs AS ({REGISTRATION_DISTINCT_SQL}),
keys AS (SELECT model_name, year, manufacturer, count(*) AS specs FROM catalog
         GROUP BY model_name, year, manufacturer HAVING count(*) >= 2)
SELECT k.model_name, k.year, k.manufacturer, k.specs,
       count(r.state) AS registrations, count(r.state) * (k.specs - 1) AS extra_rows
FROM keys k LEFT JOIN regs r
  ON r.model_name = k.model_name AND r.model_year = k.year AND r.manufacturer = k.manufacturer
GROUP BY k.model_name, k.year, k.manufacturer, k.specs
"""

UNMATCHED_REGISTRATIONS_SQL = f"""
WITH catalog AS ({VEHICLE_CATALOG_SQL}), regs AS ({REGISTRATION_DISTINCT_SQL})
SELECT manufacturer, model_name, model_year, count(*) AS rows FROM regs r
WHERE NOT EXISTS (SELECT 1 FROM catalog c WHERE c.manufacturer = r.manufacturer
                  AND c.model_name = r.model_name AND c.year = r.model_year)
GROUP BY manufacturer, model_name, model_year
"""

CATALOG_COVERAGE_SQL = f"""
WITH catalog AS ({VEHICLE_CATALOG_SQL}), regs AS ({REGISTRATION_DISTINCT_SQL}),
flagged AS (
  SELECT r.manufacturer, EXISTS (SELECT 1 FROM catalog c WHERE c.manufacturer = r.manufacturer
         AND c.model_name = r.model_name AND c.year = r.model_year) AS hit
  FROM regs r)
SELECT manufacturer, count(*) AS registrations, count(*) FILTER (WHERE hit) AS matched,
       count(*) FILTER (WHERE hit) / CAST(count(*) AS DOUBLE) AS match_rate
FROM flagged GROUP BY manufacturer
"""

UNMATCHED_STATE_CODES_SQL = f"""
WITH regs AS ({REGISTRATION_DISTINCT_SQL}), share AS ({STATE_POPULATION_SHARE_SQL})
SELECT state, count(*) AS rows,
       EXISTS (SELECT 1 FROM state_codes c WHERE c.code = r.state) AS in_state_codes
FROM regs r
WHERE NOT EXISTS (SELECT 1 FROM share s WHERE s.code = r.state)
GROUP BY state
"""
