-- Popular places binning every event by its pickup point, keeping counts above 20.
WITH r AS (
  SELECT * FROM ride_events
  WHERE CAST(start_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE
    AND CAST(start_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE
    AND CAST(end_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE
    AND CAST(end_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE
), c AS (
  SELECT is_start,
    epoch_us(CASE WHEN is_start THEN start_time ELSE end_time END) AS us,
    CAST(floor((74.05::DOUBLE - abs(CAST(start_lon AS DOUBLE))) / 0.0014::DOUBLE)
       + 250 * floor((41.0::DOUBLE - CAST(start_lat AS DOUBLE)) / 0.00125::DOUBLE) AS INTEGER) AS cell_id
  FROM r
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
HAVING count(*) > 20
