"""Ride jobs over the ride tables: each takes (spark, data_dir) and returns the result DataFrame.

``data_dir`` is a folder holding one Parquet file per table (``ride_events.parquet``,
``ride_lines.parquet``, ``trip_lines.parquet``).  Jobs described as streams
have a batch form here that returns the final result, and a streaming runner in
``tidewater.streaming`` that produces the same rows incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import rides as ops
from tidewater.session import read_table
from tidewater.sources import ride_log


def ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_events").select(*ops.RIDE_COLUMNS)


def ride_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride events whose start and end both lie inside the city box."""
    return ops.cleanse_rides(ride_events(spark, data_dir))


def ride_cell_annotation(spark: SparkSession, data_dir: str, at: str = "event") -> DataFrame:
    """Every ride event with the grid cell of its event point and that cell's centre."""
    return ops.annotate_cells(ride_events(spark, data_dir), at)


def popular_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells with at least 20 starts or ends in a 15-minute window sliding by 5 minutes."""
    return ops.popular_places(ride_events(spark, data_dir))


def popular_pickup_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular places binning every event by its pickup point, keeping counts above 20."""
    return ops.popular_places(ride_events(spark, data_dir), at="start", min_count=21)


def hourly_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hour tumbling counts of starts and ends per cell."""
    return ops.hourly_cell_counts(ride_events(spark, data_dir))


def ride_log_replay_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ride log numbered in replay order."""
    return ops.order_ride_log(ride_events(spark, data_dir))


def ride_route_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells crossed by each ride's straight line, in order."""
    return ops.route_cells(ride_events(spark, data_dir))


def ride_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ride log lines as typed ride events keyed by line id."""
    parsed = ride_log.parse_ride_lines(read_table(spark, data_dir, "ride_lines"))
    return ride_log.valid_rows(parsed, ride_log.PARSED_COLUMNS)


def ride_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid ride log lines (line_id, reason): the lines the ride parser rejects."""
    return ride_log.quarantine(ride_log.parse_ride_lines(read_table(spark, data_dir, "ride_lines")))


def ride_filtering_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ride lines inside the city box, formatted back into 9-field text."""
    rides = ops.cleanse_rides(ride_log_parse(spark, data_dir))
    return rides.select("line_id", "ride_id", "is_start", ride_log.format_ride_lines(rides).alias("line"))


def ride_cleansing_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages for the cleansed ride topic: no key, the 9-field ride text as value."""
    rides = ops.cleanse_rides(ride_events(spark, data_dir))
    return rides.select(
        "ride_id",
        "is_start",
        F.lit(None).cast("binary").alias("message_key"),
        ride_log.format_ride_lines(rides).alias("value"),
    )


def popular_places_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular places over ride messages taken as already clean (no box test)."""
    parsed = ride_log.parse_ride_lines(
        read_table(spark, data_dir, "ride_lines").select("line_id", F.col("line"))
    )
    rides = ride_log.valid_rows(parsed, ops.RIDE_COLUMNS)
    return ops.popular_places(rides, cleanse=False)


def trips_to_ride_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip CSV exports as a time-ordered START/END ride log."""
    return ride_log.trips_to_ride_log(read_table(spark, data_dir, "trip_lines"))


def popular_places_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular places as search documents with a stable id per cell, window and kind."""
    from tidewater.sinks.search_index import place_documents

    return place_documents(popular_places(spark, data_dir))


def ride_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per completed ride: destination cell, distance, direction, bucket and minutes."""
    from tidewater.operators import travel

    return travel.trip_features(ride_events(spark, data_dir))


def travel_time_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch fit of the travel-time model per destination cell and direction bucket."""
    from tidewater.operators import travel

    return travel.fit_model(ride_events(spark, data_dir))


def travel_time_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The online model's prediction for every ride start, in replay order."""
    from tidewater.operators import travel

    return travel.predict_online(ride_events(spark, data_dir)).select("ride_id", "predicted_minutes")


def travel_time_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against actual minutes for every ride the model could predict."""
    from tidewater.operators import travel

    return travel.prediction_error(ride_events(spark, data_dir))


def resumable_ride_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed ride table after all ride log input is ingested: the valid parsed lines."""
    return ride_log_parse(spark, data_dir)


def trip_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip CSV lines that give no trip, with their position, file, line number and reason."""
    return ride_log.trip_quarantine(read_table(spark, data_dir, "trip_lines"))


def rides_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and passengers under way at every fifth minute."""
    return ops.rides_in_progress(ride_events(spark, data_dir))


def overdue_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides still open two hours after their start."""
    return ops.overdue_rides(ride_events(spark, data_dir))


def trip_revenue_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and tips per pickup cell and UTC hour of day, exact to the cent."""
    trips = ride_log.parse_trip_payments(read_table(spark, data_dir, "trip_lines"))
    return ops.trip_revenue(trips.filter("error IS NULL"))


def ride_log_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ride event with its log line, which reads back to the same event."""
    rides = read_table(spark, data_dir, "ride_events")
    return rides.select("ride_id", "is_start", ride_log.format_ride_lines(rides).alias("line"))
