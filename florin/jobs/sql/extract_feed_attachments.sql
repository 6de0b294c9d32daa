-- Decoded feed attachments of qualifying veiling and bulb delivery messages.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM messages),
a AS (
    SELECT message_id, folder, lower(sender.email_address.address) AS sender, subject, body_preview,
           has_attachments, unnest(attachments) AS att, generate_subscripts(attachments, 1) - 1 AS pos
    FROM m
),
veiling AS (
    SELECT message_id, max(pos) AS pos FROM a
    WHERE folder = 'Inbox/Veiling' AND sender = 'mutaties@veiling-feed.test' AND has_attachments
      AND (contains(lower(subject), 'gln mutaties') OR contains(lower(body_preview), 'gln mutaties'))
      AND starts_with(lower(att.name), 'glnple')
    GROUP BY message_id
),
bulb AS (
    SELECT message_id, pos FROM a
    WHERE folder = 'Inbox/Bulb' AND sender IN ('gln@bulbregister.test', 'data@bulbregister.test')
      AND has_attachments AND contains(att.name, '.')
      AND lower(regexp_extract(att.name, '\.([^.]*)$', 1)) IN ('csv', 'xlsx', 'xls')
),
kept AS (SELECT * FROM veiling UNION ALL SELECT * FROM bulb)
SELECT a.message_id, CAST(a.pos AS INTEGER) AS pos, a.att.name AS name,
       try(from_base64(a.att.content_bytes)) AS content,
       try(from_base64(a.att.content_bytes)) IS NOT NULL AS ok
FROM a JOIN kept USING (message_id, pos)
