-- Per completed ride inside the box: destination cell, distance, direction, bucket and minutes.
WITH e AS (
  SELECT DISTINCT ride_id, start_time, end_time, start_lon, start_lat, end_lon, end_lat
  FROM ride_events
  WHERE NOT is_start AND CAST(start_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE
    AND CAST(start_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE
    AND CAST(end_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE
    AND CAST(end_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE
), f AS (
  SELECT ride_id, start_time, end_time, end_lon, end_lat,
    CAST(CAST(start_lat - end_lat AS FLOAT) AS DOUBLE) AS a,
    CAST(CAST(start_lon - end_lon AS FLOAT) AS DOUBLE) * cos(CAST(end_lat AS DOUBLE)) AS b
  FROM e
)
SELECT ride_id,
  CAST(floor((74.05::DOUBLE - abs(CAST(end_lon AS DOUBLE))) / 0.0014::DOUBLE)
     + 250 * floor((41.0::DOUBLE - CAST(end_lat AS DOUBLE)) / 0.00125::DOUBLE) AS INTEGER) AS cell_id,
  110.25 * sqrt(a * a + b * b) AS distance,
  CAST(trunc(degrees(atan2(a, b))) AS INTEGER) + 179 AS direction,
  CAST(trunc((CAST(trunc(degrees(atan2(a, b))) AS INTEGER) + 179) / 45) AS INTEGER) AS bucket,
  (epoch_ms(end_time) - epoch_ms(start_time)) / 60000.0 AS minutes
FROM f
