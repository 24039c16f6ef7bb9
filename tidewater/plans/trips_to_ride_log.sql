-- Trip CSV lines numbered in file order, turned into START and END events and ordered for replay.
WITH n AS (
  SELECT row_number() OVER (ORDER BY file_name, line_no) AS ride_id,
    string_split(replace(line, chr(13), ''), ',') AS f
  FROM trip_lines
), t AS (
  SELECT ride_id, len(f) AS n,
    CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS pickup,
    CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END AS dropoff,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS SMALLINT) END AS passenger_cnt,
    CASE WHEN f[6] = '' THEN 0.0::FLOAT WHEN regexp_full_match(f[6], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN') THEN TRY_CAST(f[6] AS FLOAT) END AS start_lon,
    CASE WHEN f[7] = '' THEN 0.0::FLOAT WHEN regexp_full_match(f[7], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN') THEN TRY_CAST(f[7] AS FLOAT) END AS start_lat,
    CASE WHEN f[10] = '' THEN 0.0::FLOAT WHEN regexp_full_match(f[10], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN') THEN TRY_CAST(f[10] AS FLOAT) END AS end_lon,
    CASE WHEN f[11] = '' THEN 0.0::FLOAT WHEN regexp_full_match(f[11], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN') THEN TRY_CAST(f[11] AS FLOAT) END AS end_lat
  FROM n
), ok AS (
  SELECT * FROM t
  WHERE n >= 11 AND pickup IS NOT NULL AND dropoff IS NOT NULL AND passenger_cnt IS NOT NULL
    AND start_lon IS NOT NULL AND start_lat IS NOT NULL AND end_lon IS NOT NULL AND end_lat IS NOT NULL
), ev AS (
  SELECT ride_id, true AS is_start, pickup AS start_time, TIMESTAMP '1970-01-01 00:00:00' AS end_time,
    start_lon, start_lat, end_lon, end_lat, passenger_cnt, pickup AS event_time FROM ok
  UNION ALL
  SELECT ride_id, false, pickup, dropoff, start_lon, start_lat, end_lon, end_lat, passenger_cnt, dropoff FROM ok
)
SELECT row_number() OVER (ORDER BY event_time, is_start DESC, ride_id) AS seq, * FROM ev
