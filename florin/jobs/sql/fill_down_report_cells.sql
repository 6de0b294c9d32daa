-- Merged report cells filled from the nearest filled row above in the same report.
SELECT entry_id,
       last_value(klant IGNORE NULLS) OVER w AS klant,
       last_value(project IGNORE NULLS) OVER w AS project,
       last_value(afdeling IGNORE NULLS) OVER w AS afdeling
FROM timesheets
WINDOW w AS (PARTITION BY source_file ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
