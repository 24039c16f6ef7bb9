-- Popular places over parsed ride messages with no box test.
WITH raw AS (
  SELECT line_id, string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS f
  FROM ride_lines
), typed AS (
  SELECT line_id, len(f) AS n,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS ride_id,
    CASE f[2] WHEN 'START' THEN true WHEN 'END' THEN false END AS is_start,
    CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END AS own,
    CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S') END AS other,
    CASE WHEN f[5] = '' THEN 0.0::FLOAT WHEN regexp_full_match(f[5], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN') THEN TRY_CAST(f[5] AS FLOAT) END AS start_lon,
    CASE WHEN f[6] = '' THEN 0.0::FLOAT WHEN regexp_full_match(f[6], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN') THEN TRY_CAST(f[6] AS FLOAT) END AS start_lat,
    CASE WHEN f[7] = '' THEN 0.0::FLOAT WHEN regexp_full_match(f[7], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN') THEN TRY_CAST(f[7] AS FLOAT) END AS end_lon,
    CASE WHEN f[8] = '' THEN 0.0::FLOAT WHEN regexp_full_match(f[8], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN') THEN TRY_CAST(f[8] AS FLOAT) END AS end_lat,
    CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS SMALLINT) END AS passenger_cnt,
    f[9] = '' AS no_passengers
  FROM raw
), rides AS (
  SELECT line_id, ride_id, is_start,
    CASE WHEN is_start THEN own ELSE other END AS start_time,
    CASE WHEN is_start THEN other ELSE own END AS end_time,
    start_lon, start_lat, end_lon, end_lat, passenger_cnt, own AS event_time
  FROM typed
  WHERE n = 9 AND ride_id IS NOT NULL AND is_start IS NOT NULL AND own IS NOT NULL AND other IS NOT NULL
    AND start_lon IS NOT NULL AND start_lat IS NOT NULL AND end_lon IS NOT NULL AND end_lat IS NOT NULL
    AND (passenger_cnt IS NOT NULL OR no_passengers)
),
c AS (
  SELECT is_start, epoch_us(event_time) AS us,
    TRY_CAST(floor((74.05::DOUBLE - abs(CAST(CASE WHEN is_start THEN start_lon ELSE end_lon END AS DOUBLE))) / 0.0014::DOUBLE)
       + 250 * floor((41.0::DOUBLE - CAST(CASE WHEN is_start THEN start_lat ELSE end_lat END AS DOUBLE)) / 0.00125::DOUBLE) AS INTEGER) AS cell_id
  FROM rides
), w AS (
  SELECT cell_id, is_start, (us // 300000000) * 300000000 + k * 300000000 AS end_us
  FROM c, (SELECT unnest([1, 2, 3]) AS k) AS ks
)
SELECT cell_id, make_timestamp(end_us) AS window_end, is_start,
  CAST(-(74.05::DOUBLE - (cell_id % 250) * 0.0014::DOUBLE - 0.0007::DOUBLE) AS FLOAT) AS lon,
  CAST(41.0::DOUBLE - (cell_id // 250) * 0.00125::DOUBLE - 0.000625::DOUBLE AS FLOAT) AS lat,
  count(*) AS cnt
FROM w
GROUP BY cell_id, end_us, is_start
HAVING count(*) >= 20
