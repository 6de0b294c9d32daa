-- Subscriptions per exact country code; null counted as unknown.
SELECT coalesce(landcode, 'onbekend') AS landcode, count(*) AS subscriptions
FROM subscriptions GROUP BY 1
