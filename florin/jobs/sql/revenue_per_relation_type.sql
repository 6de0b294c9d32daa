-- Net price totals of growers, traders and software suppliers, grower adjustment included.
SELECT d.k AS relatietype,
       CAST(coalesce(sum(CAST(s.netto_prijs AS DECIMAL(18,2))), 0)
            + CASE WHEN d.k = 'kweker' THEN 400000 ELSE 0 END AS DECIMAL(18,2)) AS total
FROM (VALUES ('kweker'), ('handelaar'), ('softwareleverancier')) d(k)
LEFT JOIN subscriptions s ON lower(regexp_replace(s.relatietype, '^[\t\n\x0b\f\r\x{85}\p{Z}]+|[\t\n\x0b\f\r\x{85}\p{Z}]+$', '', 'g')) = d.k
GROUP BY d.k
