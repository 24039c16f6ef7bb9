-- Distance along the reported positions of each driving session, and the direction from first to last.
WITH raw AS (
  SELECT line_id, regexp_split_to_array(line, '[,;]\s*') AS f FROM car_lines
), typed AS (
  SELECT line_id, len(f) AS n, f[2] AS id, f[1] AS car_id, f[23] AS t,
    f[21] AS lon_t, f[22] AS lat_t, f[8] AS cons_t, f[10] AS speed_t, f[13] AS thr_t, f[20] AS load_t
  FROM raw
), conv AS (
  SELECT line_id, n, id, car_id, t,
    CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:?[0-9]{2})')
         THEN try_strptime(replace(regexp_replace(t, '([+-][0-9]{2}):?([0-9]{2})$', '\1\2'), 'Z', '+0000'), '%Y-%m-%dT%H:%M:%S%z') END AS event_time,
    CASE WHEN lon_t = '' THEN 0.0::FLOAT WHEN regexp_full_match(lon_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN') THEN TRY_CAST(lon_t AS FLOAT) END AS longitude,
    CASE WHEN lat_t = '' THEN 0.0::FLOAT WHEN regexp_full_match(lat_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN') THEN TRY_CAST(lat_t AS FLOAT) END AS latitude,
    CASE WHEN cons_t = '' THEN 0.0::FLOAT WHEN regexp_full_match(cons_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN') THEN TRY_CAST(cons_t AS FLOAT) END AS consumption,
    CASE WHEN speed_t = '' THEN 0.0::FLOAT WHEN regexp_full_match(speed_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN') THEN TRY_CAST(speed_t AS FLOAT) END AS speed,
    CASE WHEN thr_t = '' THEN 0.0::FLOAT WHEN regexp_full_match(thr_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN') THEN TRY_CAST(thr_t AS FLOAT) END AS throttle,
    CASE WHEN load_t = '' THEN 0.0::FLOAT WHEN regexp_full_match(load_t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN') THEN TRY_CAST(load_t AS FLOAT) END AS engine_load
  FROM typed
), ev AS (
  SELECT line_id, id, car_id, event_time, longitude, latitude, consumption, speed, throttle, engine_load
  FROM conv
  WHERE n = 23 AND event_time IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
    AND consumption IS NOT NULL AND speed IS NOT NULL AND throttle IS NOT NULL AND engine_load IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY car_id ORDER BY event_time, id, line_id) IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY car_id ORDER BY event_time, id, line_id)) > 15000000
              THEN 1 ELSE 0 END AS new_session
  FROM ev
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY car_id ORDER BY event_time, id, line_id ROWS UNBOUNDED PRECEDING) AS sid FROM g
), spans AS (
  SELECT car_id, sid, min(event_time) AS start_time, max(event_time) AS end_time FROM s GROUP BY car_id, sid
), p AS (
  SELECT car_id, sid, longitude::DOUBLE AS lon, latitude::DOUBLE AS lat,
    row_number() OVER w AS nth, count(*) OVER (PARTITION BY car_id, sid) AS n,
    lag(longitude::DOUBLE) OVER w AS lon0, lag(latitude::DOUBLE) OVER w AS lat0,
    first_value(longitude::DOUBLE) OVER w AS lon1, first_value(latitude::DOUBLE) OVER w AS lat1
  FROM s WHERE longitude <> 0 AND latitude <> 0
  WINDOW w AS (PARTITION BY car_id, sid ORDER BY event_time, id, line_id)
), km AS (
  SELECT car_id, sid, sum(110.25 * sqrt((lat - lat0) ** 2 + ((lon - lon0) * cos(radians(lat))) ** 2)) AS km FROM p GROUP BY car_id, sid
), h AS (
  SELECT car_id, sid, degrees(atan2(lat1 - lat, (lon - lon1) * cos(radians(lat)))) AS d
  FROM p WHERE nth = n AND (lat <> lat1 OR lon <> lon1)
)
SELECT car_id, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time,
  coalesce(km, 0) AS km, CASE WHEN d < 0 THEN d + 360 ELSE d END AS heading
FROM spans LEFT JOIN km USING (car_id, sid) LEFT JOIN h USING (car_id, sid)
