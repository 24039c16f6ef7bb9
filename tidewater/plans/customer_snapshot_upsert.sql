-- Each customer's newest version.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY event_time DESC, version_id DESC) AS rn
  FROM customer_versions
)
SELECT customer_id, version_id, timezone('UTC', event_time) AS event_time, customer_info FROM r WHERE rn = 1
