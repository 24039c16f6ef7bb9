-- tf * N / df per (message id, word), terms being lower-case a-z tokens that are not stop words.
WITH d AS (SELECT DISTINCT * FROM mail_records),
n AS (SELECT count(DISTINCT message_id) AS n FROM d),
t AS (SELECT message_id, unnest(regexp_split_to_array(lower(body), '[ \t\n\r\f]+')) AS word FROM d),
k AS (
  SELECT message_id, word FROM t
  WHERE regexp_full_match(word, '[a-z]+')
    AND word NOT IN ('a', 'am', 'an', 'and', 'are', 'as', 'at', 'be', 'by', 'can', 'for', 'have', 'i', 'in',
                     'is', 'it', 'message', 'not', 'of', 'on', 'or', 'that', 'the', 'there', 'this', 'to',
                     'was', 'with', 'you')
),
tf AS (SELECT message_id, word, count(*) AS tf FROM k GROUP BY 1, 2),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY 1)
SELECT message_id, word, tf, CAST(tf AS DOUBLE) * (SELECT n FROM n) / df AS score
FROM tf JOIN df USING (word)
