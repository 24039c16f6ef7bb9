"""Travel-time model: per destination cell and direction bucket, minutes grow linearly with distance.

The model for a key is the least-squares line through the origin,
``slope = sum(x*y) / sum(x*x)`` over completed rides (x = distance in km,
y = duration in minutes).  Online, END events train the model and START
events receive ``trunc(slope * distance)`` from the ENDs seen before them, or
-1 while the key has fewer than two points (or only zero distances).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import geo
from tidewater.functions.geo import NYC, Grid
from tidewater.functions.numbers import truncate_to_int
from tidewater.operators.ordered import ordered_rows, running_aggregate
from tidewater.operators.rides import cleanse_rides, replay_order


def with_trip_features(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Add destination ``cell_id``, ``distance``, ``direction``, ``bucket`` and ``minutes``."""
    direction = geo.trip_direction()
    return (
        rides.withColumn("cell_id", geo.cell_id("end_lon", "end_lat", grid))
        .withColumn("distance", geo.trip_distance())
        .withColumn("direction", direction)
        .withColumn("bucket", geo.direction_bucket(F.col("direction")))
        .withColumn("minutes", geo.trip_minutes())
    )


def trip_features(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """One row per completed ride inside the box with the model's features."""
    ends = cleanse_rides(rides, grid).filter(~F.col("is_start"))
    feats = with_trip_features(ends, grid).select("ride_id", "cell_id", "distance", "direction", "bucket", "minutes")
    return feats.dropDuplicates(["ride_id"])


def predicted_minutes(n, sxx, sxy, distance):
    """trunc(sxy / sxx * distance) rounded to 9 decimals first; -1 without a usable model."""
    usable = (n >= 2) & (sxx != 0)
    estimate = F.round(sxy / sxx * distance, 9)
    return F.when(usable, F.coalesce(truncate_to_int(estimate), F.lit(-1))).otherwise(F.lit(-1)).cast("int")


def fit_model(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Batch fit per (cell_id, bucket): n, sxx, sxy and the slope (null when n < 2 or sxx = 0)."""
    ends = with_trip_features(cleanse_rides(rides, grid).filter(~F.col("is_start")), grid)
    fitted = ends.groupBy("cell_id", "bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("distance") * F.col("distance")).alias("sxx"),
        F.sum(F.col("distance") * F.col("minutes")).alias("sxy"),
    )
    slope = F.when((F.col("n") >= 2) & (F.col("sxx") != 0), F.col("sxy") / F.col("sxx"))
    return fitted.withColumn("slope", slope)


def predict_online(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Replay the cleansed log in event order; every START gets the current model's prediction.

    Rows are ordered by event time, START before END, then ride id; each END
    adds its point to its key's sums.  The sums are running totals per
    (cell, bucket).  Keeps ``cell_id``,
    ``bucket`` and ``distance`` next to ``predicted_minutes``.  Batch only.
    """
    feats = with_trip_features(cleanse_rides(rides, grid), grid).withColumn("event_time", geo.event_time())
    is_end = ~F.col("is_start")
    scanned = running_aggregate(
        ordered_rows(feats, ["cell_id", "bucket"], replay_order()),
        ["cell_id", "bucket"],
        replay_order(),
        {
            "n": ("sum", F.when(is_end, F.lit(1)).otherwise(F.lit(0)).cast("long")),
            "sxx": ("sum", F.when(is_end, F.col("distance") * F.col("distance")).otherwise(F.lit(0.0))),
            "sxy": ("sum", F.when(is_end, F.col("distance") * F.col("minutes")).otherwise(F.lit(0.0))),
        },
        include_current=False,
    )
    starts = scanned.filter(F.col("is_start"))
    return starts.select(
        "ride_id",
        "cell_id",
        "bucket",
        predicted_minutes(F.col("n"), F.col("sxx"), F.col("sxy"), F.col("distance")).alias("predicted_minutes"),
    )


def prediction_error(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Compare each ride's online prediction with its actual duration (rides with a model only)."""
    predictions = (
        predict_online(rides, grid)
        .filter(F.col("predicted_minutes") != -1)
        .dropDuplicates(["ride_id"])
    )
    actual = trip_features(rides, grid).select("ride_id", F.col("minutes").alias("actual_minutes"))
    joined = predictions.join(actual, "ride_id")
    error = F.col("predicted_minutes") - F.col("actual_minutes")
    return joined.select(
        "ride_id", "cell_id", "bucket", "predicted_minutes", "actual_minutes",
        error.alias("error"), F.abs(error).alias("abs_error"),
    )
