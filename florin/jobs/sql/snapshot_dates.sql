-- Snapshot date read from each landed file name.
SELECT path, name, coalesce(strftime(CASE WHEN regexp_full_match(CASE WHEN length(name) >= 10 THEN substring(name, length(name) - 9, 6) ELSE '' END, '[0-9]{6}') THEN
        CAST(try_strptime(CASE WHEN CAST(substring(CASE WHEN length(name) >= 10 THEN substring(name, length(name) - 9, 6) ELSE '' END, 5, 2) AS INTEGER) >= 69 THEN '19' ELSE '20' END
             || substring(CASE WHEN length(name) >= 10 THEN substring(name, length(name) - 9, 6) ELSE '' END, 5, 2) || '-' || substring(CASE WHEN length(name) >= 10 THEN substring(name, length(name) - 9, 6) ELSE '' END, 3, 2) || '-' || substring(CASE WHEN length(name) >= 10 THEN substring(name, length(name) - 9, 6) ELSE '' END, 1, 2),
             '%Y-%m-%d') AS DATE) END, '%d-%m-%Y'), '') AS snapshot_date FROM landed_files
