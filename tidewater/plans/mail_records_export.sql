-- Mail records as delimited text; rows holding a delimiter are left out.
SELECT message_id,
  coalesce(message_id, 'null') || '#|#' || strftime(timezone('UTC', sent_at), '%Y-%m-%d-%H:%M:%S') || '#|#' ||
  coalesce(sender, 'null') || '#|#' || coalesce(subject, 'null') || '#|#' || coalesce(body, 'null') || '#|#' ||
  coalesce(reply_to, 'null') || '##//##' AS record
FROM mail_records
WHERE NOT (coalesce(contains(message_id, '#|#') OR contains(message_id, '##//##'), false)
  OR coalesce(contains(sender, '#|#') OR contains(sender, '##//##'), false)
  OR coalesce(contains(subject, '#|#') OR contains(subject, '##//##'), false)
  OR coalesce(contains(body, '#|#') OR contains(body, '##//##'), false)
  OR coalesce(contains(reply_to, '#|#') OR contains(reply_to, '##//##'), false))
