-- The whole ride log numbered by event time, START first, then ride id.
SELECT row_number() OVER (ORDER BY CASE WHEN is_start THEN start_time ELSE end_time END,
                                   is_start DESC, ride_id) AS seq,
  ride_id, is_start, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time,
  start_lon, start_lat, end_lon, end_lat, passenger_cnt,
  timezone('UTC', CASE WHEN is_start THEN start_time ELSE end_time END) AS event_time
FROM ride_events
