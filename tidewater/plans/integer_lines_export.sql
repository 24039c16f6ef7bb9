-- Lines that hold a 32-bit integer, with the value in plain decimal.
WITH v AS (
  SELECT line_id, CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS INTEGER) END AS value
  FROM text_lines
)
SELECT line_id, value, CAST(value AS VARCHAR) AS text FROM v WHERE value IS NOT NULL
