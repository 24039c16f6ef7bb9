-- Ride events whose start and end lie inside the city box.
SELECT ride_id, is_start, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time,
  start_lon, start_lat, end_lon, end_lat, passenger_cnt
FROM ride_events
WHERE CAST(start_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE
    AND CAST(start_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE
    AND CAST(end_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE
    AND CAST(end_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE
