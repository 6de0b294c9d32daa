-- Newest n messages per delivery folder that pass the delivery filter.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM messages),
r AS (
    SELECT *, row_number() OVER (PARTITION BY folder ORDER BY received_at DESC, message_id) AS rn
    FROM m WHERE folder IN ('Inbox/Veiling', 'Inbox/Bulb')
)
SELECT folder, message_id, received_at FROM r
WHERE has_attachments
  AND ((folder = 'Inbox/Veiling' AND rn <= 1
        AND lower(sender.email_address.address) = 'mutaties@veiling-feed.test'
        AND (contains(lower(subject), 'gln mutaties') OR contains(lower(body_preview), 'gln mutaties')))
    OR (folder = 'Inbox/Bulb' AND rn <= 2
        AND lower(sender.email_address.address) IN ('gln@bulbregister.test', 'data@bulbregister.test')))
