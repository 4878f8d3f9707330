"""Learned estimates: vehicle type, electric range, location clusters, adoption trends.

Type and range are learned as back-off tables: the training statistic (most
frequent type, mean range) is aggregated at several levels of detail, from
(make, model, year) down to the whole fleet, and each vehicle takes the most
specific level that saw training data.  Fitting is a handful of hash
aggregations and prediction a few joins with tables bounded by the number of
models, so both run at any fleet size without leaving the JVM.

Location clusters use Spark ML's distributed k-means on points of the unit
sphere, so distances respect the earth's curvature.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evmart.functions import point_lat, point_lon, positive_digits, shift_month, usable_point
from evmart.operators.fleet import BEV, PHEV
from evmart.operators.registry import CUMULATIVE_SQL
from evmart.operators.sizing import broadcast_if_small

HOLDOUT_MODULUS = 10


def _key(c: str) -> Column:
    """Feature text: lower case, trimmed, inner white space collapsed."""
    return F.regexp_replace(F.trim(F.lower(F.col(c))), r"\s+", " ")


def _year_key() -> Column:
    return F.regexp_replace(F.trim(F.col("model_year")), r"\.0\z", "")


def is_holdout(id_col: str = "dol_vehicle_id") -> Column:
    return F.pmod(F.col(id_col), F.lit(HOLDOUT_MODULUS)) == 0


def _features(df: DataFrame) -> DataFrame:
    return df.withColumns({"_make": _key("make"), "_model": _key("model"), "_year": _year_key()})


def _materialised(rows: DataFrame) -> DataFrame:
    """Write the feature rows once to the checkpoint folder.

    Training tables for every level and the prediction targets all read
    them; without this each would recompute the current table's shuffle.
    """
    return rows.select(
        "dol_vehicle_id", "make", "model", "model_year", "electric_vehicle_type",
        *[c for c in rows.columns if c.startswith("_")],
    ).checkpoint()


def _backoff(
    train: DataFrame, target: DataFrame, levels: list[list[str]], stat: Column, name: str
) -> tuple[DataFrame, Column]:
    """Join one fitted table per level onto ``target``; return the most specific value.

    Each fitted table has one row per key combination of its level (bounded by
    the number of makes and models) and is broadcast to the target after a
    size check.
    """
    picked = target
    for i, keys in enumerate(levels):
        fitted = train.groupBy(*keys).agg(stat.alias(f"_{name}{i}"))
        picked = picked.join(broadcast_if_small(fitted), on=keys, how="left")
    return picked, F.coalesce(*[F.col(f"_{name}{i}") for i in range(len(levels))])


def ev_type_classifier(current: DataFrame) -> DataFrame:
    """Predict BEV or PHEV for unlabelled and held-out vehicles.

    Training rows are labelled vehicles whose id is not a multiple of ten.
    Each level votes with its most frequent training type; the fleet-wide
    majority answers when no level saw the vehicle's make.
    """
    t = F.col("electric_vehicle_type")
    rows = _features(current).withColumn("_labelled", t.isin(BEV, PHEV) & t.isNotNull())
    rows = _materialised(rows)
    train = rows.where(F.col("_labelled") & ~is_holdout())
    target = rows.where(~F.col("_labelled") | is_holdout())
    levels = [["_make", "_model", "_year"], ["_make", "_model"], ["_make"]]
    bev_share = F.avg(F.when(t == BEV, 1.0).otherwise(0.0))
    with_votes, share = _backoff(train, target, levels, bev_share, "bev")
    fleet = train.agg(bev_share).scalar()
    guess = F.coalesce(share, fleet, F.lit(1.0))
    return with_votes.select(
        "dol_vehicle_id",
        t.alias("actual_type"),
        F.when(guess >= 0.5, F.lit(BEV)).otherwise(F.lit(PHEV)).alias("predicted_type"),
    )


def electric_range_imputation(current: DataFrame) -> DataFrame:
    """Estimate electric range for vehicles never researched, and for held-out ones."""
    rows = _materialised(_features(current).withColumn("_range", positive_digits(F.col("electric_range"))))
    train = rows.where(F.col("_range").isNotNull() & ~is_holdout())
    target = rows.where(F.col("_range").isNull() | is_holdout())
    levels = [
        ["_make", "_model", "_year", "electric_vehicle_type"],
        ["_make", "_model", "electric_vehicle_type"],
        ["_make", "_model"],
        ["_make", "electric_vehicle_type"],
        ["electric_vehicle_type"],
    ]
    with_means, mean = _backoff(train, target, levels, F.avg("_range"), "range")
    fleet = train.agg(F.avg("_range")).scalar()
    predicted = F.greatest(F.coalesce(mean, fleet, F.lit(0.0)), F.lit(0.0))
    return with_means.select(
        "dol_vehicle_id", F.col("_range").alias("actual_range"), predicted.cast("double").alias("predicted_range")
    )


def location_clusters(current: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Assign each located vehicle to one of ``k`` geographic clusters.

    Points go onto the unit sphere (x, y, z) before k-means, and cluster
    centres are reported back as latitude and longitude.
    """
    located = current.where(usable_point(F.col("vehicle_location"))).select(
        "dol_vehicle_id", "state",
        point_lat(F.col("vehicle_location")).alias("latitude"),
        point_lon(F.col("vehicle_location")).alias("longitude"),
    ).where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = located.withColumns(
        {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}
    )
    features = VectorAssembler(inputCols=["_x", "_y", "_z"], outputCol="_features").transform(points)
    features = features.persist()
    try:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="cluster").fit(
            features
        )
        centres = [
            (i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(model.clusterCenters())
        ]
        spark = current.sparkSession
        centre_df = spark.createDataFrame(centres, "cluster int, cx double, cy double, cz double").select(
            "cluster",
            F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("center_latitude"),
            F.degrees(F.atan2("cy", "cx")).alias("center_longitude"),
        )
        assigned = model.transform(features).select(
            "dol_vehicle_id", "state", "latitude", "longitude", F.col("cluster").cast("int").alias("cluster")
        ).checkpoint()
    finally:
        features.unpersist()
    return assigned.join(F.broadcast(centre_df), on="cluster").select(
        "dol_vehicle_id", "state", "latitude", "longitude", "cluster", "center_latitude", "center_longitude"
    )


def adoption_trend_by_state(cumulative: DataFrame, horizon: int = 3) -> DataFrame:
    """Least-squares line through each state's monthly new vehicles, forecast ``horizon`` months.

    Months are numbered by their position among all months present; the fit
    uses the closed-form sums (n, sum t, sum y, sum t*y, sum t*t), one hash
    aggregation per state.  Numbering the months is a window over the
    distinct months only, a calendar of a few dozen rows.
    """
    months = cumulative.select("extract_month").distinct()
    numbered = months.select(
        "extract_month",
        (F.dense_rank().over(Window.orderBy("extract_month")) - 1).alias("t"),
    )
    pts = cumulative.join(numbered, on="extract_month").select(
        "state",
        "extract_month",
        F.col("t").cast("double").alias("t"),
        F.col("new_vehicles").cast("double").alias("y"),
    )
    sums = pts.groupBy("state").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("y")).alias("sty"), F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.max("extract_month").alias("_last"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    fit = sums.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")
    )
    ahead = fit.select(
        "state", "slope", "intercept", "n", "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h")
    )
    return ahead.select(
        "state",
        shift_month(F.col("_last"), F.col("_h")).alias("forecast_month"),
        (F.col("intercept") + F.col("slope") * (F.col("n") - 1 + F.col("_h"))).alias("forecast"),
        "slope",
    )



# SQL statement of the trend, for checking against DuckDB.

def _trend_sql() -> str:
    return f"""
WITH c AS ({CUMULATIVE_SQL}),
t AS (SELECT extract_month, CAST(dense_rank() OVER (ORDER BY extract_month) - 1 AS DOUBLE) AS t
      FROM (SELECT DISTINCT extract_month FROM c)),
fit AS (SELECT state, count(*) AS n, max(c.extract_month) AS last,
               coalesce(regr_slope(new_vehicles, t.t), 0) AS slope,
               avg(new_vehicles) - coalesce(regr_slope(new_vehicles, t.t), 0) * avg(t.t) AS intercept
        FROM c JOIN t USING (extract_month) GROUP BY state)
SELECT state, strftime(CAST(last || '-01' AS DATE) + h * INTERVAL 1 MONTH, '%Y-%m') AS forecast_month,
       intercept + slope * (n - 1 + h) AS forecast, slope
FROM fit, (SELECT unnest([1, 2, 3]) AS h)
"""


ADOPTION_TREND_SQL = _trend_sql()
