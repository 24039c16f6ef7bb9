-- Per car and UTC day: events, time range, top speed and erraticness.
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
)
SELECT car_id, CAST(timezone('UTC', event_time) AS DATE) AS day,
  timezone('UTC', min(event_time)) AS start_time, timezone('UTC', max(event_time)) AS end_time, count(*) AS length,
  CAST(trunc(max(speed)) AS INTEGER) AS max_speed, stddev_pop(CAST(throttle AS DOUBLE)) AS erraticness,
  CASE WHEN round(stddev_pop(CAST(throttle AS DOUBLE)), 9) < 2.5 THEN 'calm'
       WHEN round(stddev_pop(CAST(throttle AS DOUBLE)), 9) < 5 THEN 'busy' ELSE 'crazy' END AS style
FROM ev GROUP BY car_id, CAST(timezone('UTC', event_time) AS DATE)
