-- Newest snapshot file per registered code list.
WITH c AS (
    SELECT regexp_extract(name, '^(CN|CM|CC|CG|CT|CO|CU|CE|CV|CP|CF|CY|CS|CA|CR)(.{6})\.txt$', 1) AS code_list,
           path, name, modification_time, CASE WHEN regexp_full_match(CASE WHEN length(name) >= 10 THEN substring(name, length(name) - 9, 6) ELSE '' END, '[0-9]{6}') THEN
        CAST(try_strptime(CASE WHEN CAST(substring(CASE WHEN length(name) >= 10 THEN substring(name, length(name) - 9, 6) ELSE '' END, 5, 2) AS INTEGER) >= 69 THEN '19' ELSE '20' END
             || substring(CASE WHEN length(name) >= 10 THEN substring(name, length(name) - 9, 6) ELSE '' END, 5, 2) || '-' || substring(CASE WHEN length(name) >= 10 THEN substring(name, length(name) - 9, 6) ELSE '' END, 3, 2) || '-' || substring(CASE WHEN length(name) >= 10 THEN substring(name, length(name) - 9, 6) ELSE '' END, 1, 2),
             '%Y-%m-%d') AS DATE) END AS d
    FROM landed_files
    WHERE regexp_full_match(name, '(CN|CM|CC|CG|CT|CO|CU|CE|CV|CP|CF|CY|CS|CA|CR).{6}\.txt')
)
SELECT code_list,
       arg_max(path, (d IS NOT NULL, d, modification_time, path)) AS path,
       arg_max(name, (d IS NOT NULL, d, modification_time, path)) AS name,
       coalesce(strftime(arg_max(d, (d IS NOT NULL, d, modification_time, path)), '%d-%m-%Y'), '')
           AS snapshot_date
FROM c GROUP BY code_list
