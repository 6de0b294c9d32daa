-- Hours in total and per category, for all entries, each person and each task.
-- include shared/timesheet_entries.sql
, rows AS (
    SELECT 'total' AS measure, NULL AS name, * FROM entries
    UNION ALL SELECT 'person', persoon, * FROM entries WHERE persoon IS NOT NULL
    UNION ALL SELECT 'task', taak, * FROM entries WHERE taak IS NOT NULL
)
SELECT measure, name, count(*) AS entries, CAST(coalesce(sum(seconds), 0) AS DOUBLE) / 3600 AS hours,
       CAST(coalesce(sum(seconds) FILTER (WHERE sick), 0) AS DOUBLE) / 3600 AS sick_hours,
       CAST(coalesce(sum(seconds) FILTER (WHERE leave), 0) AS DOUBLE) / 3600 AS leave_hours,
       CAST(coalesce(sum(seconds) FILTER (WHERE overtime), 0) AS DOUBLE) / 3600 AS overtime_hours
FROM rows GROUP BY measure, name
