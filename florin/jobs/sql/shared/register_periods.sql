-- Mutations of every valid GLN, one for each change time (p), each with the time of its successor.
WITH m AS (
    SELECT DISTINCT ON (source_file, row_idx) *, regexp_replace(regexp_replace(GLN_company_address_code, '^[\t\n\x0b\f\r\x{85}\p{Z}]+|[\t\n\x0b\f\r\x{85}\p{Z}]+$', '', 'g'), '\.0$', '') AS gln
    FROM gln_mutations
    WHERE contains(lower(regexp_extract(source_file, '[^/]*$')), 'bedrijfscodering_')
       OR contains(lower(regexp_extract(source_file, '[^/]*$')), 'locatiecodering_')
),
w AS (
    SELECT gln, change_date_time AS valid_from, arg_max(m, (file_modified, source_file, row_idx)) AS r
    FROM m WHERE regexp_full_match(gln, '[0-9]{13}') GROUP BY gln, change_date_time
),
p AS (
    SELECT gln, valid_from, lead(valid_from) OVER (PARTITION BY gln ORDER BY valid_from NULLS FIRST) AS valid_to, r
    FROM w
)
