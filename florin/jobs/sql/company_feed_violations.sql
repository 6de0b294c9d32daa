-- Field-rule violations of cleaned company rows.
WITH rows AS (
    SELECT DISTINCT ON (source_file, row_idx) *
    FROM gln_mutations
    WHERE contains(lower(regexp_extract(source_file, '[^/]*$')), 'bedrijfscodering_')
),
cleaned AS (
    SELECT * REPLACE ('1' AS Sector_code,
        CASE WHEN expiry_date IS NOT NULL THEN NULL ELSE FH_registration_nr END AS FH_registration_nr,
        CAST(NULL AS VARCHAR) AS expiry_date)
    FROM rows
),
rules(col, typ, mx) AS (
    VALUES
        ('Sector_code', 'N', 1),
        ('GLN_code_requester', 'N', 13),
        ('chamber_registration_number', 'N', 8),
        ('coc_branch_number', 'N', 12),
        ('phytosanitary_registration_number', 'N', 10),
        ('company_role_code', 'A', 1),
        ('company_location_level_code', 'N', 1),
        ('company_name', 'AN', 70),
        ('alternative_company_name', 'AN', 70),
        ('street_name', 'AN', 35),
        ('street_number', 'AN', 9),
        ('street_number_suffix', 'AN', 6),
        ('postal_identification_code', 'AN', 9),
        ('city_name', 'AN', 35),
        ('country_name_code', 'AN', 3),
        ('country_prod_code', 'AN', 3),
        ('GLN_company_address_code_organisation', 'N', 13),
        ('entry_date', 'N', 8),
        ('expiry_date', 'N', 8),
        ('change_date_time', 'N', 12),
        ('request_date_time', 'N', 12)
),
cells AS (
    SELECT source_file, row_idx, col, regexp_replace(raw, '\.0(\n?)$', '\1') AS v
    FROM (UNPIVOT (SELECT source_file, row_idx, "Sector_code", "GLN_code_requester", "chamber_registration_number", "coc_branch_number", "phytosanitary_registration_number", "company_role_code", "company_location_level_code", "company_name", "alternative_company_name", "street_name", "street_number", "street_number_suffix", "postal_identification_code", "city_name", "country_name_code", "country_prod_code", "GLN_company_address_code_organisation", "entry_date", "expiry_date", "change_date_time", "request_date_time" FROM cleaned)
          ON COLUMNS(* EXCLUDE (source_file, row_idx)) INTO NAME col VALUE raw)
)
SELECT source_file, row_idx, c.col AS "column", 'length' AS rule, v AS value,
       c.col || '[row ' || CAST(row_idx AS VARCHAR) || ']: length ' || CAST(length(v) AS VARCHAR)
       || ' > ' || CAST(r.mx AS VARCHAR) AS message
FROM cells c JOIN rules r ON r.col = c.col
WHERE length(v) > r.mx
UNION ALL
SELECT source_file, row_idx, c.col, 'type', v,
       c.col || '[row ' || CAST(row_idx AS VARCHAR) || ']: invalid (' || r.typ || '): ''' || v || ''''
FROM cells c JOIN rules r ON r.col = c.col
WHERE (r.typ = 'N' AND NOT regexp_full_match(v, '[\p{Nd}]*'))
   OR (r.typ = 'A' AND NOT regexp_full_match(v, '[A-Za-z]*'))
