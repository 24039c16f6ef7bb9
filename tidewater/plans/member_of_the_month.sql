-- Per month, the human senders with the most mails, ties kept.
WITH c AS (
  SELECT strftime(timezone('UTC', sent_at), '%Y-%m') AS month, CASE WHEN strpos(sender, '<') > 0 THEN
    (CASE WHEN ends_with(string_split(sender, '<')[-1], '>')
          THEN left(string_split(sender, '<')[-1], length(string_split(sender, '<')[-1]) - 1)
          ELSE string_split(sender, '<')[-1] END)
  ELSE sender END AS address, count(*) AS cnt
  FROM mail_records GROUP BY 1, 2
), h AS (
  SELECT * FROM c WHERE address NOT IN ('jira@example.org', 'git@git.example.org', 'no-reply@example.org')
), m AS (SELECT month, max(cnt) AS top FROM h GROUP BY month)
SELECT h.month, h.address, h.cnt FROM h JOIN m ON h.month = m.month AND h.cnt = m.top
