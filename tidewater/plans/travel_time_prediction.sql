-- Every START's prediction from the END points earlier in replay order of its cell and bucket.
WITH r AS (
  SELECT * FROM ride_events
  WHERE CAST(start_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE
    AND CAST(start_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE
    AND CAST(end_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE
    AND CAST(end_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE
), f AS (
  SELECT ride_id, is_start,
    CASE WHEN is_start THEN start_time ELSE end_time END AS et,
    CAST(floor((74.05::DOUBLE - abs(CAST(end_lon AS DOUBLE))) / 0.0014::DOUBLE)
       + 250 * floor((41.0::DOUBLE - CAST(end_lat AS DOUBLE)) / 0.00125::DOUBLE) AS INTEGER) AS cell_id,
    CAST(CAST(start_lat - end_lat AS FLOAT) AS DOUBLE) AS a,
    CAST(CAST(start_lon - end_lon AS FLOAT) AS DOUBLE) * cos(CAST(end_lat AS DOUBLE)) AS b,
    (epoch_ms(end_time) - epoch_ms(start_time)) / 60000.0 AS minutes
  FROM r
), g AS (
  SELECT *, 110.25 * sqrt(a * a + b * b) AS d,
    CAST(trunc((CAST(trunc(degrees(atan2(a, b))) AS INTEGER) + 179) / 45) AS INTEGER) AS bucket
  FROM f
), s AS (
  SELECT ride_id, is_start, cell_id, bucket, d,
    sum(CASE WHEN NOT is_start THEN 1 ELSE 0 END) OVER w AS n,
    sum(CASE WHEN NOT is_start THEN d * d ELSE 0 END) OVER w AS sxx,
    sum(CASE WHEN NOT is_start THEN d * minutes ELSE 0 END) OVER w AS sxy
  FROM g
  WINDOW w AS (PARTITION BY cell_id, bucket ORDER BY et, is_start DESC, ride_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), p AS (
  SELECT ride_id, cell_id, bucket,
    CASE WHEN coalesce(n, 0) >= 2 AND sxx <> 0 THEN CAST(trunc(round(sxy / sxx * d, 9)) AS INTEGER) ELSE -1 END AS predicted_minutes
  FROM s WHERE is_start
)
SELECT ride_id, predicted_minutes FROM p
