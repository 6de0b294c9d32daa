-- Status tiles of the internal dashboard.
-- include shared/timesheet_entries.sql
, t AS (
    SELECT CAST(coalesce(sum(seconds), 0) AS DOUBLE) / 3600 AS total, CAST(coalesce(sum(CASE WHEN sick THEN seconds END), 0) AS DOUBLE) / 3600 AS sick, CAST(coalesce(sum(CASE WHEN leave THEN seconds END), 0) AS DOUBLE) / 3600 AS leave,
           CAST(coalesce(sum(CASE WHEN overtime THEN seconds END), 0) AS DOUBLE) / 3600 AS overtime, CAST(coalesce(sum(CASE WHEN taak = 'Beheer' THEN seconds END), 0) AS DOUBLE) / 3600 AS admin, count(*) AS n
    FROM entries
),
p AS (
    SELECT *, CASE WHEN total > 0 THEN round_even(sick / total * 100, 2) ELSE 0.0 END AS pct FROM t
)
SELECT 'home' AS panel,
       CASE WHEN round_even(admin, 2) < 200 THEN 'groen' WHEN round_even(admin, 2) < 300 THEN 'oranje'
            ELSE 'rood' END AS color,
       round_even(admin, 2) AS hours, CAST(NULL AS DOUBLE) AS sick_pct FROM p
UNION ALL
SELECT 'ziekteverzuim', CASE WHEN pct < 3 THEN 'groen' WHEN pct < 5 THEN 'oranje' ELSE 'rood' END,
       round_even(sick, 2), pct FROM p WHERE n > 0
UNION ALL SELECT 'verlof', 'groen', round_even(leave, 2), NULL FROM p WHERE n > 0
UNION ALL SELECT 'overuren', 'oranje', round_even(overtime, 2), NULL FROM p WHERE n > 0
UNION ALL SELECT 'per_persoon_totaal', 'groen', round_even(total, 2), NULL FROM p WHERE n > 0
UNION ALL SELECT 'totale_uren_per_taak', 'groen', round_even(total, 2), NULL FROM p WHERE n > 0
