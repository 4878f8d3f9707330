"""Near-identical spellings: clusters of model names and catalog match suggestions.

Pairs within edit distance 1 or 2 are found through *deletion keys* rather
than by comparing every spelling with every other: two strings within
distance ``d`` share a string obtained by deleting at most ``d`` characters
from each, so an equi-join on those keys yields exactly the candidate pairs,
and a group of spellings sharing a key is linked to one representative
instead of pairwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evmart.functions import fold_spelling
from evmart.operators.cleaning import VEHICLE_CATALOG_SQL
from evmart.operators.reports import UNMATCHED_REGISTRATIONS_SQL


def _deletions(text: Column) -> Column:
    """Array of (pos, key): the text with its ``pos``-th code point deleted."""
    positions = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(
        positions,
        lambda i: F.struct(
            i.alias("pos"),
            F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)).alias("key"),
        ),
    )


def deletion_keys(text: Column, depth: int) -> Column:
    """Distinct strings reachable from ``text`` by deleting up to ``depth`` code points."""
    level = F.array(text)
    keys = level
    for _ in range(depth):
        shorter = F.transform(level, lambda s: F.transform(_deletions(s), lambda d: d["key"]))
        level = F.array_distinct(F.flatten(shorter))
        keys = F.array_distinct(F.concat(keys, level))
    return keys


def _connected_components(nodes: DataFrame, edges: DataFrame, group: str, node: str) -> DataFrame:
    """Least node per connected component, by iterated min-label propagation.

    ``nodes`` has (group, node); ``edges`` has (group, a, b), undirected.  Each
    round is a join and an aggregation; lineage is cut with ``checkpoint()``
    in the shared checkpoint folder so long chains do not grow the plan.
    Rounds stop when no label changes (at most the component diameter).
    """
    both = edges.select(group, "a", "b").unionByName(
        edges.select(group, F.col("b").alias("a"), F.col("a").alias("b"))
    ).distinct().checkpoint()
    labels = nodes.select(group, node, F.col(node).alias("label")).checkpoint()
    while True:
        pushed = both.join(
            labels.select(group, F.col(node).alias("b"), F.col("label").alias("_in")), on=[group, "b"]
        ).select(group, F.col("a").alias(node), F.col("_in").alias("label"))
        updated = labels.unionByName(pushed).groupBy(group, node).agg(F.min("label").alias("label")).checkpoint()
        changed = (
            updated.join(labels.select(group, node, F.col("label").alias("_old")), on=[group, node])
            .where(F.col("label") < F.col("_old"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            return labels


def model_spelling_clusters(records: DataFrame) -> DataFrame:
    """Cluster model spellings of one make that chain through edits of one character."""
    raw = (
        records.where(F.col("make").isNotNull() & F.col("model").isNotNull())
        .groupBy("make", "model")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("cluster_make", fold_spelling(F.col("make")))
        .withColumn("_norm_model", fold_spelling(F.col("model")))
        .checkpoint()
    )
    nodes = raw.select(F.col("cluster_make").alias("g"), F.col("_norm_model").alias("n")).distinct()
    dels = nodes.select("g", "n", F.explode(_deletions(F.col("n"))).alias("d")).select(
        "g", "n", F.col("d.pos").alias("pos"), F.col("d.key").alias("key")
    )
    # same length, differing at one position: all share (key, pos); link each to the least
    subst = dels.groupBy("g", "key", "pos").agg(F.min("n").alias("_hub"))
    subst_edges = dels.join(subst, on=["g", "key", "pos"]).where(F.col("n") != F.col("_hub")).select(
        "g", F.col("n").alias("a"), F.col("_hub").alias("b")
    )
    # one character longer: deleting it gives another node exactly
    indel_edges = dels.join(nodes.select("g", F.col("n").alias("key")), on=["g", "key"]).select(
        "g", F.col("n").alias("a"), F.col("key").alias("b")
    )
    labels = _connected_components(nodes, subst_edges.unionByName(indel_edges), "g", "n")
    sizes = labels.groupBy("g", "label").agg(F.count(F.lit(1)).alias("cluster_size"))
    clustered = labels.join(sizes, on=["g", "label"]).select(
        F.col("g").alias("cluster_make"), F.col("n").alias("_norm_model"),
        F.col("label").alias("cluster_model"), "cluster_size",
    )
    return raw.join(clustered, on=["cluster_make", "_norm_model"]).select(
        "make", "model", "cluster_make", "cluster_model", "cluster_size", "rows"
    )


def _norm_year(c: Column) -> Column:
    return F.regexp_replace(c, r"\.0\z", "")


def catalog_match_suggestions(unmatched: DataFrame, catalog: DataFrame, max_distance: int = 2) -> DataFrame:
    """Closest catalog keys (same make and year after folding) for unmatched registration keys.

    Candidates share a deletion key of depth ``max_distance``; only those
    pairs get an exact Levenshtein distance, and the least distance per
    unmatched key is kept when it is at most ``max_distance`` (ties kept).
    """
    u = unmatched.select(
        "manufacturer", "model_name", "model_year", "rows",
        fold_spelling(F.col("manufacturer")).alias("_make"),
        _norm_year(fold_spelling(F.col("model_year"))).alias("_year"),
        fold_spelling(F.col("model_name")).alias("_model"),
    ).checkpoint()
    c = (
        catalog.select("manufacturer", "model_name", "year").distinct()
        .select(
            F.col("model_name").alias("suggested_model_name"),
            F.col("year").alias("suggested_year"),
            fold_spelling(F.col("manufacturer")).alias("_make"),
            _norm_year(fold_spelling(F.col("year"))).alias("_year"),
            fold_spelling(F.col("model_name")).alias("_cmodel"),
        )
        .checkpoint()
    )
    uk = u.select("*", F.explode(deletion_keys(F.col("_model"), max_distance)).alias("_key"))
    ck = c.select("*", F.explode(deletion_keys(F.col("_cmodel"), max_distance)).alias("_key"))
    pairs = uk.join(ck, on=["_make", "_year", "_key"]).drop("_key").distinct()
    scored = pairs.withColumn("distance", F.levenshtein("_model", "_cmodel").cast("int")).where(
        F.col("distance") <= max_distance
    )
    best = scored.groupBy("manufacturer", "model_name", "model_year").agg(F.min("distance").alias("_best"))
    return scored.join(best, on=["manufacturer", "model_name", "model_year"]).where(
        F.col("distance") == F.col("_best")
    ).select(
        "manufacturer", "model_name", "model_year", "rows", "suggested_model_name", "suggested_year", "distance"
    ).distinct()


# SQL statement of the suggestions, for checking against DuckDB.

def _suggestions_sql() -> str:
    fold = r"regexp_replace(trim(lower(nfc_normalize({c}))), '\s+', ' ', 'g')"
    year = r"regexp_replace(" + fold + r", '\.0$', '')"
    return f"""
WITH u AS ({UNMATCHED_REGISTRATIONS_SQL}),
c AS (SELECT DISTINCT manufacturer, model_name, year FROM ({VEHICLE_CATALOG_SQL})),
pairs AS (
  SELECT u.manufacturer, u.model_name, u.model_year, u.rows, c.model_name AS suggested_model_name,
         c.year AS suggested_year,
         CAST(levenshtein({fold.format(c='u.model_name')}, {fold.format(c='c.model_name')}) AS INTEGER) AS distance
  FROM u JOIN c ON {fold.format(c='u.manufacturer')} = {fold.format(c='c.manufacturer')}
               AND {year.format(c='u.model_year')} = {year.format(c='c.year')})
SELECT DISTINCT * FROM pairs p
WHERE distance <= 2 AND distance = (SELECT min(distance) FROM pairs q WHERE q.manufacturer = p.manufacturer
      AND q.model_name = p.model_name AND q.model_year = p.model_year)
"""


CATALOG_SUGGESTIONS_SQL = _suggestions_sql()


# SQL statement of the clusters: components by recursive reachability, for DuckDB.
MODEL_CLUSTERS_SQL = r"""
WITH RECURSIVE raw AS (
  SELECT make, model, count(*) AS rows,
         regexp_replace(trim(lower(nfc_normalize(make))), '\s+', ' ', 'g') AS g,
         regexp_replace(trim(lower(nfc_normalize(model))), '\s+', ' ', 'g') AS n
  FROM ev_registrations WHERE make IS NOT NULL AND model IS NOT NULL GROUP BY make, model),
nodes AS (SELECT DISTINCT g, n FROM raw),
edges AS (SELECT a.g, a.n AS a, b.n AS b FROM nodes a JOIN nodes b ON a.g = b.g AND levenshtein(a.n, b.n) <= 1),
walk(g, n, label) AS (SELECT g, n, n FROM nodes
                      UNION SELECT w.g, e.b, w.label FROM walk w JOIN edges e ON e.g = w.g AND e.a = w.n),
comp AS (SELECT g, n, min(label) AS cluster_model FROM walk GROUP BY g, n),
sizes AS (SELECT g, cluster_model, count(*) AS cluster_size FROM comp GROUP BY g, cluster_model)
SELECT r.make, r.model, r.g AS cluster_make, c.cluster_model, s.cluster_size, r.rows
FROM raw r JOIN comp c ON c.g = r.g AND c.n = r.n JOIN sizes s ON s.g = c.g AND s.cluster_model = c.cluster_model
"""
