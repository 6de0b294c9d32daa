-- Thirty equal-width bins over the known net prices.
WITH v AS (SELECT netto_prijs AS x FROM subscriptions WHERE netto_prijs IS NOT NULL AND NOT isnan(netto_prijs)),
s AS (
    SELECT CASE WHEN min(x) IS NULL THEN 0.0 WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN max(x) IS NULL THEN 1.0 WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM v
),
e AS (
    SELECT CAST(b.range AS INTEGER) AS bin,
           s.lo + b.range * (s.hi - s.lo) / 30 AS lower,
           s.lo + (b.range + 1) * (s.hi - s.lo) / 30 AS upper
    FROM range(30) b, s
)
SELECT e.bin, e.lower, e.upper,
       (SELECT count(*) FROM v WHERE v.x >= e.lower AND (v.x < e.upper OR e.bin = 29)) AS count
FROM e
