-- Lines that stand in only one of two consecutive snapshots of a registered code list.
WITH dated AS (
    SELECT left(name, 2) AS code_list, path, modification_time,
           try_strptime(CASE WHEN substr(name, 7, 2) >= '69' THEN '19' ELSE '20' END
                        || substr(name, 7, 2) || substr(name, 5, 2) || substr(name, 3, 2), '%Y%m%d')::DATE AS d,
           content
    FROM landed_files
    WHERE regexp_full_match(name, '(CN|CM|CC|CG|CT|CO|CU|CE|CV|CP|CF|CY|CS|CA|CR)[0-9]{6}\.txt')
),
files AS (
    SELECT *, lag(d) OVER (PARTITION BY code_list ORDER BY d) AS previous, lead(d) OVER (PARTITION BY code_list ORDER BY d) AS next
    FROM (SELECT DISTINCT ON (code_list, d) * FROM dated WHERE d IS NOT NULL
          ORDER BY code_list, d, modification_time DESC, path DESC)
),
lines AS (
    -- Bytes that are not UTF-8 are read as Latin-1, one character each.
    SELECT DISTINCT code_list, d, previous, next, line
    FROM (SELECT *, unnest(string_split(replace(coalesce(try(decode(content)), array_to_string(list_transform(
              range(octet_length(content)), lambda i: chr(('0x' || substr(hex(content), 2 * i + 1, 2))::INTEGER)), '')),
              chr(13) || chr(10), chr(10)), chr(10))) AS line FROM files)
    WHERE line <> ''
)
SELECT code_list, d AS snapshot_date, previous AS previous_date, 'added' AS change, line
FROM lines a
WHERE previous IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lines b WHERE b.code_list = a.code_list AND b.d = a.previous AND b.line = a.line)
UNION ALL
SELECT code_list, next, d, 'removed', line
FROM lines a
WHERE next IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lines b WHERE b.code_list = a.code_list AND b.d = a.next AND b.line = a.line)
