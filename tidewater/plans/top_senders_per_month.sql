-- Per month, human senders with competition rank at most 3.
WITH c AS (
  SELECT strftime(timezone('UTC', sent_at), '%Y-%m') AS month, CASE WHEN strpos(sender, '<') > 0 THEN
    (CASE WHEN ends_with(string_split(sender, '<')[-1], '>')
          THEN left(string_split(sender, '<')[-1], length(string_split(sender, '<')[-1]) - 1)
          ELSE string_split(sender, '<')[-1] END)
  ELSE sender END AS address, count(*) AS cnt
  FROM mail_records GROUP BY 1, 2
), h AS (
  SELECT * FROM c WHERE address NOT IN ('jira@example.org', 'git@git.example.org', 'no-reply@example.org')
), r AS (
  SELECT a.month, a.address, a.cnt,
    1 + (SELECT count(*) FROM h b WHERE b.month = a.month AND b.cnt > a.cnt) AS rank
  FROM h a
)
SELECT month, address, cnt, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 3
