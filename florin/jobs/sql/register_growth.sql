-- Locations in the register at the end of each month, with those that joined and left since the month before.
-- include shared/register_periods.sql
, months AS (
    SELECT unnest(generate_series(date_trunc('month', min(file_modified)) - INTERVAL 1 MONTH,
                                  date_trunc('month', max(file_modified)), INTERVAL 1 MONTH)) AS month_start
    FROM m
),
active AS (
    SELECT DISTINCT month_start, gln FROM months JOIN p
      ON coalesce(valid_from, '') < strftime(month_start + INTERVAL 1 MONTH, '%Y%m')
     AND (valid_to IS NULL OR valid_to >= strftime(month_start + INTERVAL 1 MONTH, '%Y%m'))
    WHERE coalesce(length(regexp_replace(r.expiry_date, '^[\t\n\x0b\f\r\x{85}\p{Z}]+|[\t\n\x0b\f\r\x{85}\p{Z}]+$', '', 'g')), 0) = 0
),
changes AS (
    SELECT coalesce(a.month_start, b.month_start + INTERVAL 1 MONTH) AS month_start, a.gln AS now, b.gln AS earlier
    FROM active a FULL JOIN active b ON a.gln = b.gln AND a.month_start = b.month_start + INTERVAL 1 MONTH
)
SELECT strftime(months.month_start, '%Y-%m') AS month, count(now) AS active,
       count(now) FILTER (WHERE earlier IS NULL) AS joined, count(earlier) FILTER (WHERE now IS NULL) AS left_register
FROM months LEFT JOIN changes ON changes.month_start = months.month_start
WHERE months.month_start > (SELECT min(month_start) FROM months)
GROUP BY months.month_start
