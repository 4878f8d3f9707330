"""Accounts of every raw registration record on its way into the published table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evmart.operators.cleaning import REGISTRATION_REQUIRED, any_missing, registration_distinct
from evmart.operators.enrich import CITY_ENRICHMENT_SQL, ENRICH_INPUTS_SQL
from evmart.operators.reports import with_match_counts

FIGURES = [
    "raw_rows", "incomplete_rows", "distinct_rows", "unmatched_rows", "enriched_rows", "published_rows",
]


class OutOfBalance(RuntimeError):
    """Raised when the published table doesn't hold the rows that its inputs give."""


def publish_account(registrations: DataFrame, share: DataFrame, catalog: DataFrame, published: DataFrame) -> DataFrame:
    """Per state, where its raw records went: left out, merged, repeated, and found in the published table.

    ``published`` is the stored city-level table; its rows are counted there.  Every
    input is counted by state first and the counts are added up, so a state that only
    one side knows has its row too, and NULL is a group.  ``balanced`` tells whether the figures add up.
    """
    raw = registrations.groupBy("state").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(any_missing(REGISTRATION_REQUIRED)).alias("incomplete_rows")
    )
    matched = with_match_counts(registration_distinct(registrations), share, catalog, ["state"])
    n, entries = F.col("registrations"), F.col("catalog_entries")
    enriched = n * F.greatest(F.col("state_shares"), F.lit(1)) * F.greatest(entries, F.lit(1))
    distinct = matched.groupBy("state").agg(
        F.sum(n).alias("distinct_rows"),
        F.sum(F.when(entries == 0, n).otherwise(0)).alias("unmatched_rows"),
        F.sum(enriched).alias("enriched_rows"),
    )
    stored = published.groupBy("state").agg(F.count(F.lit(1)).alias("published_rows"))
    parts = raw.unionByName(distinct, allowMissingColumns=True).unionByName(stored, allowMissingColumns=True)
    account = parts.groupBy("state").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in FIGURES]).select(
        "state", "raw_rows", "incomplete_rows",
        (F.col("raw_rows") - F.col("incomplete_rows") - F.col("distinct_rows")).alias("merged_rows"),
        "unmatched_rows",
        (F.col("enriched_rows") - F.col("distinct_rows")).alias("extra_rows"),
        "published_rows",
    )
    expected = F.expr("raw_rows - incomplete_rows - merged_rows + extra_rows")
    return account.withColumn("balanced", expected == F.col("published_rows"))


def enforce_balance(account: DataFrame) -> DataFrame:
    """Return the account when every state is balanced; raise :class:`OutOfBalance` otherwise."""
    off = account.where(~F.col("balanced")).agg(F.count(F.lit(1)), F.min("state"), F.sum("published_rows")).first()
    if off[0]:
        raise OutOfBalance(f"{off[0]} states don't add up, {off[1]} among them; they have {off[2]} published rows")
    return account


# SQL statement for checking against DuckDB.

PUBLISH_ACCOUNT_SQL = ENRICH_INPUTS_SQL + f"""
, raw AS (SELECT state, count(*) AS raw_rows, count(*) FILTER (
            WHERE state IS NULL OR model_year IS NULL OR make IS NULL OR model IS NULL) AS incomplete_rows
          FROM ev_registrations GROUP BY state),
cleaned AS (
  SELECT state, count(*) AS n, count(*) FILTER (WHERE c = 0) AS unmatched, sum(greatest(s, 1) * greatest(c, 1) - 1) AS extra
  FROM (SELECT r.state, (SELECT count(*) FROM share WHERE code = r.state) AS s,
               (SELECT count(*) FROM catalog WHERE model_name = r.model_name AND year = r.model_year
                  AND manufacturer = r.manufacturer) AS c FROM regs r) GROUP BY state),
published AS (SELECT state, count(*) AS n FROM ({CITY_ENRICHMENT_SQL}) e GROUP BY state)
SELECT raw.state, raw_rows, incomplete_rows, raw_rows - incomplete_rows - coalesce(c.n, 0) AS merged_rows,
       coalesce(unmatched, 0) AS unmatched_rows, coalesce(extra, 0)::BIGINT AS extra_rows,
       coalesce(p.n, 0) AS published_rows, coalesce(c.n, 0) + coalesce(extra, 0) = coalesce(p.n, 0) AS balanced
FROM raw LEFT JOIN cleaned c ON c.state = raw.state LEFT JOIN published p ON p.state = raw.state
"""
