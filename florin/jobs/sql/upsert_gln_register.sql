-- Current GLN register: newest mutation wins, ended GLNs leave.
WITH m AS (
    SELECT DISTINCT ON (source_file, row_idx) *, regexp_replace(regexp_replace(GLN_company_address_code, '^[\t\n\x0b\f\r\x{85}\p{Z}]+|[\t\n\x0b\f\r\x{85}\p{Z}]+$', '', 'g'), '\.0$', '') AS gln
    FROM gln_mutations
    WHERE contains(lower(regexp_extract(source_file, '[^/]*$')), 'bedrijfscodering_')
       OR contains(lower(regexp_extract(source_file, '[^/]*$')), 'locatiecodering_')
),
w AS (
    SELECT gln, arg_max(m, (change_date_time IS NOT NULL, change_date_time, file_modified,
                            source_file, row_idx)) AS r
    FROM m WHERE regexp_full_match(gln, '[0-9]{13}') GROUP BY gln
)
SELECT gln, r.source_file, r.row_idx, r.company_name, r.change_date_time
FROM w
WHERE coalesce(length(regexp_replace(r.expiry_date, '^[\t\n\x0b\f\r\x{85}\p{Z}]+|[\t\n\x0b\f\r\x{85}\p{Z}]+$', '', 'g')), 0) = 0
