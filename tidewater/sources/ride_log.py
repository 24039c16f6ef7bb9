"""Ride log text: parse and validate 9-field lines, write them back, and convert trip exports.

Line format: ``ride_id,START|END,own time,other time,start_lon,start_lat,end_lon,end_lat,passengers``
with times as ``yyyy-MM-dd HH:mm:ss`` UTC.  An END line gives its end time
first.  A START line carries 1970-01-01 00:00:00 as its end time.

Parsing never raises on bad input: every line gets an ``error`` text (null when
valid), so a job can split valid rows from the quarantine in one pass, or stop
on the first invalid line with ``fail_fast``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import evaluate_once
from tidewater.functions.times import parse_utc, utc_format
from tidewater.operators.ordered import dense_sequence
from tidewater.operators.rides import RIDE_COLUMNS, replay_order
from tidewater.sources.text_files import read_numbered_lines

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# A decimal number, optionally with an exponent.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

PARSED_COLUMNS = ["line_id", *RIDE_COLUMNS, "event_time"]


class InvalidInputError(ValueError):
    """Raised by fail-fast readers on the first invalid line."""


def integer_field(text: Column, type_name: str) -> Column:
    """Strictly parse an integer field: digits with an optional sign, in range, no spaces."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def float_field(text: Column, empty_as_zero: bool = True, nan: bool = True) -> Column:
    """Strictly parse a FLOAT field; empty text means 0.0 when ``empty_as_zero``, ``NaN`` is valid when ``nan``."""
    valid = text.rlike(DECIMAL_PATTERN)
    parsed = F.when(valid | (text == "NaN") if nan else valid, text.try_cast("float"))
    if empty_as_zero:
        return F.when(text == "", F.lit(0.0).cast("float")).otherwise(parsed)
    return parsed


def time_field(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` UTC text."""
    return F.when(text.rlike(TIME_PATTERN), parse_utc(text, TIME_FORMAT))


def parse_ride_lines(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """Parse raw ride log lines; one row per input line with the ride columns and ``error``.

    A single trailing carriage return is dropped; nothing else is trimmed.  An
    empty coordinate means 0.0 and an empty passenger count means an unknown
    (null) count, which is how ``format_ride_lines`` writes one.
    """
    raw = F.col(line_col)
    text = F.when(raw.endswith("\r"), raw.substr(F.lit(1), F.length(raw) - 1)).otherwise(raw)
    fields = evaluate_once(lines.select(F.col(id_col).alias("line_id"), F.split(text, ",", -1).alias("f")))
    f = [F.get(F.col("f"), i) for i in range(9)]
    kind = f[1]
    is_start = F.when(kind == "START", F.lit(True)).when(kind == "END", F.lit(False))
    own, other = time_field(f[2]), time_field(f[3])
    typed = evaluate_once(fields.select(
        "line_id",
        F.size("f").alias("n_fields"),
        integer_field(f[0], "bigint").alias("ride_id"),
        is_start.alias("is_start"),
        own.alias("own_time"),
        other.alias("other_time"),
        float_field(f[4]).alias("start_lon"),
        float_field(f[5]).alias("start_lat"),
        float_field(f[6]).alias("end_lon"),
        float_field(f[7]).alias("end_lat"),
        integer_field(f[8], "smallint").alias("passenger_cnt"),
        (f[8] == "").alias("no_passengers"),
    ))
    error = (
        F.when(F.col("n_fields") != 9, F.concat(F.lit("expected 9 fields, found "), F.col("n_fields").cast("string")))
        .when(F.col("ride_id").isNull(), F.lit("bad ride id"))
        .when(F.col("is_start").isNull(), F.lit("unknown event kind"))
        .when(F.col("own_time").isNull() | F.col("other_time").isNull(), F.lit("bad time"))
        .when(
            F.col("start_lon").isNull() | F.col("start_lat").isNull()
            | F.col("end_lon").isNull() | F.col("end_lat").isNull(),
            F.lit("bad coordinate"),
        )
        .when(F.col("passenger_cnt").isNull() & ~F.col("no_passengers"), F.lit("bad passenger count"))
    )
    start_time = F.when(F.col("is_start"), F.col("own_time")).otherwise(F.col("other_time"))
    end_time = F.when(F.col("is_start"), F.col("other_time")).otherwise(F.col("own_time"))
    return typed.select(
        "line_id",
        "ride_id",
        "is_start",
        start_time.alias("start_time"),
        end_time.alias("end_time"),
        "start_lon",
        "start_lat",
        "end_lon",
        "end_lat",
        "passenger_cnt",
        F.col("own_time").alias("event_time"),
        error.alias("error"),
    )


def valid_rows(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of a parse result without an error, projected to ``columns``."""
    return parsed.filter(F.col("error").isNull()).select(*columns)


def quarantine(parsed: DataFrame, key: str = "line_id") -> DataFrame:
    """The (key, error) pairs of lines that failed to parse."""
    return parsed.filter(F.col("error").isNotNull()).select(key, F.col("error").alias("reason"))


def raise_on_invalid(parsed: DataFrame, key: str = "line_id") -> None:
    """Fail fast: raise on the first invalid line (by key) of a parse result."""
    bad = quarantine(parsed, key).orderBy(key).limit(1).collect()
    if bad:
        raise InvalidInputError(f"invalid line {bad[0][key]}: {bad[0]['reason']}")


def read_ride_log(
    spark: SparkSession, path: str, fail_fast: bool = False, streaming: bool = False
) -> DataFrame:
    """Read ride log text files (gzip allowed); one ride event per valid line.

    Plain text carries no line identity, so the rows hold the ride columns and
    ``event_time`` only; invalid lines are skipped, or raise with ``fail_fast``.
    """
    reader = spark.readStream if streaming else spark.read
    lines = reader.text(path).select(F.col("value").alias("line"), F.lit(None).cast("long").alias("line_id"))
    parsed = parse_ride_lines(lines)
    if fail_fast and not streaming:
        bad = parsed.filter(F.col("error").isNotNull()).select("error").limit(1).collect()
        if bad:
            raise InvalidInputError(f"invalid ride line: {bad[0]['error']}")
    return valid_rows(parsed, [*RIDE_COLUMNS, "event_time"])


def format_ride_lines(rides: DataFrame) -> Column:
    """The 9-field text line of each ride row (inverse of ``parse_ride_lines``).

    Coordinates are written as the shortest decimal text that reads back to the
    same FLOAT; a null passenger count becomes empty text.
    """
    start = F.col("is_start")
    own = F.when(start, F.col("start_time")).otherwise(F.col("end_time"))
    other = F.when(start, F.col("end_time")).otherwise(F.col("start_time"))
    return F.concat_ws(
        ",",
        F.col("ride_id").cast("string"),
        F.when(start, F.lit("START")).otherwise(F.lit("END")),
        utc_format(own, TIME_FORMAT),
        utc_format(other, TIME_FORMAT),
        F.col("start_lon").cast("string"),
        F.col("start_lat").cast("string"),
        F.col("end_lon").cast("string"),
        F.col("end_lat").cast("string"),
        F.coalesce(F.col("passenger_cnt").cast("string"), F.lit("")),
    )


def write_ride_lines(rides: DataFrame, path: str, compression: str | None = None, mode: str = "errorifexists") -> None:
    """Write rides as 9-field text lines, one file per task."""
    writer = rides.select(format_ride_lines(rides).alias("value")).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


# Raw trip exports: 1-based CSV columns used for the ride log, and the amounts.
TRIP_FIELDS, TRIP_TIP, TRIP_TOTAL = 18, 16, 18
MONEY_PATTERN = r"\A-?[0-9]+([.][0-9]{1,2})?\z"
TRIP_PICKUP_TIME, TRIP_DROPOFF_TIME, TRIP_PASSENGERS = 2, 3, 4
TRIP_PICKUP_LON, TRIP_PICKUP_LAT, TRIP_DROPOFF_LON, TRIP_DROPOFF_LAT = 6, 7, 10, 11


def number_lines(trip_lines: DataFrame) -> DataFrame:
    """Give every line its 1-based position in (file_name, line_no) order as ``ride_id``."""
    return dense_sequence(trip_lines, [], [F.col("file_name").asc(), F.col("line_no").asc()], "ride_id")


def parse_trip_lines(numbered: DataFrame) -> DataFrame:
    """Parse numbered trip CSV lines into one trip row each, with ``error`` for rejected lines.

    All carriage returns are removed; an empty coordinate means 0.0.
    """
    text = F.regexp_replace(F.col("line"), "\r", "")
    fields = evaluate_once(numbered.select("ride_id", "file_name", "line_no", F.split(text, ",", -1).alias("f")))

    def f(i: int) -> Column:
        return F.get(F.col("f"), i - 1)

    typed = evaluate_once(fields.select(
        "ride_id",
        "file_name",
        "line_no",
        F.size("f").alias("n_fields"),
        time_field(f(TRIP_PICKUP_TIME)).alias("pickup"),
        time_field(f(TRIP_DROPOFF_TIME)).alias("dropoff"),
        integer_field(f(TRIP_PASSENGERS), "smallint").alias("passenger_cnt"),
        float_field(f(TRIP_PICKUP_LON)).alias("start_lon"),
        float_field(f(TRIP_PICKUP_LAT)).alias("start_lat"),
        float_field(f(TRIP_DROPOFF_LON)).alias("end_lon"),
        float_field(f(TRIP_DROPOFF_LAT)).alias("end_lat"),
    ))
    error = (
        F.when(F.col("n_fields") < 11, F.lit("fewer than 11 fields"))
        .when(F.col("pickup").isNull() | F.col("dropoff").isNull(), F.lit("bad time"))
        .when(F.col("passenger_cnt").isNull(), F.lit("bad passenger count"))
        .when(
            F.col("start_lon").isNull() | F.col("start_lat").isNull()
            | F.col("end_lon").isNull() | F.col("end_lat").isNull(),
            F.lit("bad coordinate"),
        )
    )
    return typed.withColumn("error", error).drop("n_fields")


def read_trip_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a folder of trip CSV files: ``file_name``, ``line_no``, ``line``."""
    return read_numbered_lines(spark, path)


def parse_trip_payments(trip_lines: DataFrame) -> DataFrame:
    """Pickup time and point, tip and total of each trip CSV line, with ``error`` for lines that are no trip.

    Amounts are exact decimals.  All carriage returns are removed; an empty
    coordinate means 0.0.
    """
    fields = evaluate_once(trip_lines.select("file_name", "line_no", F.split(F.regexp_replace("line", "\r", ""), ",", -1).alias("f")))

    def f(i: int) -> Column:
        return F.get(F.col("f"), i - 1)

    def money(i: int) -> Column:
        return F.when(f(i).rlike(MONEY_PATTERN), f(i).try_cast("decimal(20,2)"))

    typed = evaluate_once(fields.select(
        "file_name", "line_no", F.size("f").alias("n_fields"), time_field(f(TRIP_PICKUP_TIME)).alias("pickup"),
        float_field(f(TRIP_PICKUP_LON)).alias("lon"), float_field(f(TRIP_PICKUP_LAT)).alias("lat"),
        money(TRIP_TIP).alias("tip"), money(TRIP_TOTAL).alias("total"),
    ))
    error = (
        F.when(F.col("n_fields") != TRIP_FIELDS, F.lit("not 18 fields"))
        .when(F.col("pickup").isNull(), F.lit("bad time"))
        .when(F.col("lon").isNull() | F.col("lat").isNull(), F.lit("bad coordinate"))
        .when(F.col("tip").isNull() | F.col("total").isNull(), F.lit("bad amount"))
    )
    return typed.withColumn("error", error).drop("n_fields")


def trips_to_events(trips: DataFrame) -> DataFrame:
    """Turn valid trips into ride events: a START at pickup and an END at drop-off."""
    epoch = F.timestamp_seconds(F.lit(0))
    kinds = F.array(F.lit(True), F.lit(False))
    events = trips.select("*", F.explode(kinds).alias("is_start"))
    return events.select(
        "ride_id",
        "is_start",
        F.col("pickup").alias("start_time"),
        F.when(F.col("is_start"), epoch).otherwise(F.col("dropoff")).alias("end_time"),
        "start_lon",
        "start_lat",
        "end_lon",
        "end_lat",
        "passenger_cnt",
        F.when(F.col("is_start"), F.col("pickup")).otherwise(F.col("dropoff")).alias("event_time"),
    )


def trips_to_ride_log(trip_lines: DataFrame) -> DataFrame:
    """Convert trip CSV lines into a time-ordered ride log numbered by ``seq``."""
    parsed = parse_trip_lines(number_lines(trip_lines))
    events = trips_to_events(parsed.filter(F.col("error").isNull()))
    ordered = dense_sequence(events, [], replay_order())
    return ordered.select("seq", *RIDE_COLUMNS, "event_time")


def trip_quarantine(trip_lines: DataFrame) -> DataFrame:
    """Trip lines that give no trip, with their position, file, line number and reason."""
    parsed = parse_trip_lines(number_lines(trip_lines))
    return parsed.filter(F.col("error").isNotNull()).select(
        "ride_id", "file_name", "line_no", F.col("error").alias("reason")
    )


def write_ordered_ride_log(log: DataFrame, path: str, compression: str | None = None, mode: str = "errorifexists") -> None:
    """Write a numbered ride log as 9-field lines in ``seq`` order.

    A range-partitioned sort keeps each output file a contiguous, ordered slice
    of the log, so reading the files by name replays the events in order.
    """
    ordered = log.orderBy("seq")
    writer = ordered.select(format_ride_lines(ordered).alias("value")).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
