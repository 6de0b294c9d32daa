-- Top organisation of every registered GLN, following parent organisation GLNs.
WITH RECURSIVE m AS (
    SELECT DISTINCT ON (source_file, row_idx) *, regexp_replace(regexp_replace(GLN_company_address_code, '^[\t\n\x0b\f\r\x{85}\p{Z}]+|[\t\n\x0b\f\r\x{85}\p{Z}]+$', '', 'g'), '\.0$', '') AS gln
    FROM gln_mutations
    WHERE contains(lower(regexp_extract(source_file, '[^/]*$')), 'bedrijfscodering_')
       OR contains(lower(regexp_extract(source_file, '[^/]*$')), 'locatiecodering_')
),
w AS (
    SELECT gln, arg_max(m, (change_date_time IS NOT NULL, change_date_time, file_modified,
                            source_file, row_idx)) AS r
    FROM m WHERE regexp_full_match(gln, '[0-9]{13}') GROUP BY gln
),
reg AS (
    SELECT gln, regexp_replace(regexp_replace(r.GLN_company_address_code_organisation, '^[\t\n\x0b\f\r\x{85}\p{Z}]+|[\t\n\x0b\f\r\x{85}\p{Z}]+$', '', 'g'), '\.0$', '') AS org FROM w
    WHERE coalesce(length(regexp_replace(r.expiry_date, '^[\t\n\x0b\f\r\x{85}\p{Z}]+|[\t\n\x0b\f\r\x{85}\p{Z}]+$', '', 'g')), 0) = 0
),
links AS (
    SELECT a.gln, CASE WHEN regexp_full_match(a.org, '[0-9]{13}') AND a.org <> a.gln
                        AND b.gln IS NOT NULL THEN a.org END AS parent
    FROM reg a LEFT JOIN reg b ON b.gln = a.org
),
walk(gln, cur, depth, seen, cyc) AS (
    SELECT gln, gln, 0, [gln], false FROM links
    UNION ALL
    SELECT w.gln, l.parent, w.depth + 1, list_append(w.seen, l.parent), list_contains(w.seen, l.parent)
    FROM walk w JOIN links l ON l.gln = w.cur
    WHERE l.parent IS NOT NULL AND NOT w.cyc
)
SELECT gln,
       CASE WHEN bool_or(cyc) THEN NULL ELSE arg_max(cur, depth) END AS root_gln,
       CAST(CASE WHEN bool_or(cyc) THEN NULL ELSE max(depth) END AS INTEGER) AS depth,
       bool_or(cyc) AS in_cycle
FROM walk GROUP BY gln
