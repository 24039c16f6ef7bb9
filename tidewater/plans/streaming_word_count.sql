-- Final running word count: equal to the batch count.
WITH t AS (SELECT unnest(regexp_split_to_array(lower(line), '[^a-z0-9_]+')) AS word FROM text_lines)
SELECT word, count(*) AS cnt FROM t WHERE word <> '' GROUP BY word
