-- Least-squares slope through the origin of minutes over distance per destination cell and bucket.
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
)
SELECT cell_id, bucket, count(*) AS n, sum(d * d) AS sxx, sum(d * minutes) AS sxy,
  CASE WHEN count(*) >= 2 AND sum(d * d) <> 0 THEN sum(d * minutes) / sum(d * d) END AS slope
FROM g WHERE NOT is_start
GROUP BY cell_id, bucket
