-- Replies between sender addresses, tracker and git bots excluded.
WITH a AS (
  SELECT message_id, reply_to, CASE WHEN strpos(sender, '<') > 0 THEN
    (CASE WHEN ends_with(string_split(sender, '<')[-1], '>')
          THEN left(string_split(sender, '<')[-1], length(string_split(sender, '<')[-1]) - 1)
          ELSE string_split(sender, '<')[-1] END)
  ELSE sender END AS address FROM mail_records
)
SELECT r.address AS replier, p.address AS author, count(*) AS cnt
FROM a r JOIN a p ON r.reply_to = p.message_id
WHERE r.address NOT IN ('jira@example.org', 'git@git.example.org')
  AND p.address NOT IN ('jira@example.org', 'git@git.example.org')
GROUP BY 1, 2
