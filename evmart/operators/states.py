"""State dimension: population estimates, two-letter codes and population shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evmart.functions import one_decimal_text, parse_int32, percent_one_decimal


def with_population(population: DataFrame) -> DataFrame:
    """Add ``population``, the raw estimate read as a 32-bit integer (NULL when malformed)."""
    return population.withColumn("population", parse_int32(F.col("pop_estimate")))


def population_parse_audit(population: DataFrame) -> DataFrame:
    """One row per raw population row showing how its estimate is read."""
    return with_population(population).select(
        "state_name",
        "pop_estimate",
        "population",
        F.col("population").isNotNull().alias("parsed"),
    )


def join_state_codes(population: DataFrame, codes: DataFrame) -> DataFrame:
    """Population rows with their two-letter code, names compared exactly.

    A population row without a code keeps a NULL code; a code without a
    population row is lost.
    """
    return with_population(population).select("state_name", "population").join(
        codes.select("state_name", "code"), on="state_name", how="left"
    )


def total_population(population: DataFrame) -> DataFrame:
    """One row: the sum of every parsed population estimate, repeated rows included."""
    return with_population(population).agg(F.sum("population").alias("total_population"))


def state_population_share(population: DataFrame, codes: DataFrame) -> DataFrame:
    """Each state's code, population and percentage of the national total.

    The total sums every parsed population row, repeated rows and rows without
    a code included, and is computed once as a scalar subquery so the plan
    stays lazy.  Population rows join code rows on the exact state name; a row
    without a code keeps a NULL code, and a code without population is lost.
    """
    total = total_population(population).scalar()
    return join_state_codes(population, codes).select(
        "code",
        "population",
        percent_one_decimal(F.col("population"), total).alias("ratio"),
    ).distinct()


def state_ratio_text(share: DataFrame) -> DataFrame:
    """The share as text with exactly one decimal, NULL when the share is NULL."""
    return share.select("code", "population", one_decimal_text(F.col("ratio")).alias("ratio_text"))


def state_code_coverage(population: DataFrame, codes: DataFrame) -> DataFrame:
    """Which state names have a population row, a code row, or both."""
    pop_names = population.select("state_name").distinct().withColumn("in_population", F.lit(True))
    code_rows = codes.select("state_name", "code").distinct().withColumn("in_codes", F.lit(True))
    return pop_names.join(code_rows, on="state_name", how="full").select(
        "state_name",
        "code",
        F.coalesce("in_population", F.lit(False)).alias("in_population"),
        F.coalesce("in_codes", F.lit(False)).alias("in_codes"),
    )


# SQL statements for checking against DuckDB.  printf('%.1f') rounds the
# exact binary value half to even, as format_number does.

POPULATION_PARSE_AUDIT_SQL = r"""
SELECT state_name, pop_estimate,
       TRY_CAST(regexp_extract(pop_estimate, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS population,
       TRY_CAST(regexp_extract(pop_estimate, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) IS NOT NULL AS parsed
FROM state_population
"""

STATE_POPULATION_SHARE_SQL = r"""
WITH pop AS (
  SELECT state_name,
         TRY_CAST(regexp_extract(pop_estimate, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS population
  FROM state_population
), total AS (SELECT CAST(sum(population) AS DOUBLE) AS t FROM pop)
SELECT DISTINCT c.code, p.population,
       CASE WHEN p.population IS NULL OR (SELECT t FROM total) = 0 THEN NULL
            ELSE CAST(printf('%.1f', (p.population / (SELECT t FROM total)) * 100) AS DOUBLE) END AS ratio
FROM pop p LEFT JOIN state_codes c ON p.state_name = c.state_name
"""

JOIN_STATE_CODES_SQL = r"""
SELECT p.state_name,
       TRY_CAST(regexp_extract(p.pop_estimate, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS population,
       c.code
FROM state_population p LEFT JOIN state_codes c ON p.state_name = c.state_name
"""

TOTAL_POPULATION_SQL = r"""
SELECT CAST(sum(TRY_CAST(regexp_extract(pop_estimate, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER))
            AS BIGINT) AS total_population
FROM state_population
"""

STATE_RATIO_TEXT_SQL = f"""
SELECT code, population, CASE WHEN ratio IS NULL THEN NULL ELSE printf('%.1f', ratio) END AS ratio_text
FROM ({STATE_POPULATION_SHARE_SQL}) share
"""

STATE_CODE_COVERAGE_SQL = """
SELECT coalesce(p.state_name, c.state_name) AS state_name, c.code,
       p.state_name IS NOT NULL AS in_population, c.state_name IS NOT NULL AS in_codes
FROM (SELECT DISTINCT state_name FROM state_population) p
FULL JOIN (SELECT DISTINCT state_name, code FROM state_codes) c ON p.state_name = c.state_name
"""
