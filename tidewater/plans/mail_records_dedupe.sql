-- One record per message id: the smallest by sent_at, sender, subject, body, reply_to, nulls first.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY message_id
    ORDER BY sent_at NULLS FIRST, sender NULLS FIRST, subject NULLS FIRST, body NULLS FIRST, reply_to NULLS FIRST) AS rn
  FROM mail_records
)
SELECT message_id, timezone('UTC', sent_at) AS sent_at, sender, subject, body, reply_to FROM r WHERE rn = 1
