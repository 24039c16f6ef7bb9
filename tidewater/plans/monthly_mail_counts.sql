-- Mails per UTC month and sender address.
SELECT strftime(timezone('UTC', sent_at), '%Y-%m') AS month,
  CASE WHEN strpos(sender, '<') > 0 THEN
    (CASE WHEN ends_with(string_split(sender, '<')[-1], '>')
          THEN left(string_split(sender, '<')[-1], length(string_split(sender, '<')[-1]) - 1)
          ELSE string_split(sender, '<')[-1] END)
  ELSE sender END AS address,
  count(*) AS cnt
FROM mail_records
GROUP BY 1, 2
