-- One-hour tumbling counts of starts and ends per cell.
WITH r AS (
  SELECT * FROM ride_events
  WHERE CAST(start_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE
    AND CAST(start_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE
    AND CAST(end_lon AS DOUBLE) BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE
    AND CAST(end_lat AS DOUBLE) BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE
), c AS (
  SELECT is_start,
    epoch_us(CASE WHEN is_start THEN start_time ELSE end_time END) AS us,
    CAST(floor((74.05::DOUBLE - abs(CAST(CASE WHEN is_start THEN start_lon ELSE end_lon END AS DOUBLE))) / 0.0014::DOUBLE)
       + 250 * floor((41.0::DOUBLE - CAST(CASE WHEN is_start THEN start_lat ELSE end_lat END AS DOUBLE)) / 0.00125::DOUBLE) AS INTEGER) AS cell_id
  FROM r
)
SELECT cell_id, make_timestamp((us // 3600000000) * 3600000000 + 3600000000) AS window_end, is_start,
  CAST(-(74.05::DOUBLE - (cell_id % 250) * 0.0014::DOUBLE - 0.0007::DOUBLE) AS FLOAT) AS lon,
  CAST(41.0::DOUBLE - (cell_id // 250) * 0.00125::DOUBLE - 0.000625::DOUBLE AS FLOAT) AS lat,
  count(*) AS cnt
FROM c
GROUP BY cell_id, us // 3600000000, is_start
