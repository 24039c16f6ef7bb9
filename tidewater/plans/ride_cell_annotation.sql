-- Every ride event with the grid cell of its event point and the cell's centre.
WITH p AS (
  SELECT ride_id, is_start,
    CASE WHEN is_start THEN start_time ELSE end_time END AS event_time,
    CAST(CASE WHEN is_start THEN start_lon ELSE end_lon END AS DOUBLE) AS lon,
    CAST(CASE WHEN is_start THEN start_lat ELSE end_lat END AS DOUBLE) AS lat
  FROM ride_events
), g AS (
  SELECT ride_id, is_start, event_time, (CAST(lon AS VARCHAR) ILIKE '%nan%' OR CAST(lat AS VARCHAR) ILIKE '%nan%') AS bad,
    floor((74.05::DOUBLE - abs(lon)) / 0.0014::DOUBLE) AS x,
    floor((41.0::DOUBLE - lat) / 0.00125::DOUBLE) AS y
  FROM p
)
SELECT ride_id, is_start, timezone('UTC', event_time) AS event_time,
  CASE WHEN NOT bad THEN TRY_CAST(x + 250 * y AS INTEGER) END AS cell_id,
  CASE WHEN NOT bad THEN CAST(-(74.05::DOUBLE - x * 0.0014::DOUBLE - 0.0007::DOUBLE) AS FLOAT) END AS cell_lon,
  CASE WHEN NOT bad THEN CAST(41.0::DOUBLE - y * 0.00125::DOUBLE - 0.000625::DOUBLE AS FLOAT) END AS cell_lat
FROM g
