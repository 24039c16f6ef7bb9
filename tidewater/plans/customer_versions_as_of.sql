-- Each customer's newest version valid at 2024-03-07 12:00:00 UTC.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY event_time DESC, version_id DESC) AS rn
  FROM customer_versions WHERE event_time <= TIMESTAMPTZ '2024-03-07 12:00:00+00'
)
SELECT customer_id, version_id, timezone('UTC', event_time) AS event_time, customer_info FROM r WHERE rn = 1
