-- Provisional rows use versions that had arrived by the trade's arrival; final rows use all versions.
SELECT t.trade_id, timezone('UTC', t.arrival_time) AS arrival_time, false AS is_final, timezone('UTC', t.event_time) AS event_time, t.customer_id, t.trade_info, v.version_id,
  CASE WHEN v.version_id IS NULL THEN 'No customer info available' ELSE v.customer_info END AS customer_info
FROM trades t LEFT JOIN LATERAL (
  SELECT c.version_id, c.customer_info FROM customer_versions c
  WHERE c.customer_id = t.customer_id AND c.event_time <= t.event_time AND c.arrival_time <= t.arrival_time
  ORDER BY c.event_time DESC, c.version_id DESC LIMIT 1
) v ON true
UNION ALL
SELECT t.trade_id, timezone('UTC', t.arrival_time) AS arrival_time, true AS is_final, timezone('UTC', t.event_time) AS event_time, t.customer_id, t.trade_info, v.version_id,
  CASE WHEN v.version_id IS NULL THEN 'No customer info available' ELSE v.customer_info END AS customer_info
FROM trades t LEFT JOIN LATERAL (
  SELECT c.version_id, c.customer_info FROM customer_versions c
  WHERE c.customer_id = t.customer_id AND c.event_time <= t.event_time
  ORDER BY c.event_time DESC, c.version_id DESC LIMIT 1
) v ON true
