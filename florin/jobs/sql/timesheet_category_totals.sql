-- Overall and per-category hours with the sick percentage.
-- include shared/timesheet_entries.sql
, t AS (
    SELECT CAST(coalesce(sum(seconds), 0) AS DOUBLE) / 3600 AS total_hours, CAST(coalesce(sum(CASE WHEN sick THEN seconds END), 0) AS DOUBLE) / 3600 AS sick_hours,
           CAST(coalesce(sum(CASE WHEN leave THEN seconds END), 0) AS DOUBLE) / 3600 AS leave_hours, CAST(coalesce(sum(CASE WHEN overtime THEN seconds END), 0) AS DOUBLE) / 3600 AS overtime_hours
    FROM entries
)
SELECT *, CASE WHEN total_hours > 0 THEN round_even(sick_hours / total_hours * 100, 2) ELSE 0.0 END
       AS sick_pct
FROM t
