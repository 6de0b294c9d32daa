-- Cleaned company feed rows.
WITH rows AS (
    SELECT DISTINCT ON (source_file, row_idx) *
    FROM gln_mutations
    WHERE contains(lower(regexp_extract(source_file, '[^/]*$')), 'bedrijfscodering_')
)
SELECT source_file, row_idx, GLN_company_address_code, company_name, '1' AS Sector_code,
       CASE WHEN expiry_date IS NOT NULL THEN NULL ELSE FH_registration_nr END AS FH_registration_nr,
       CAST(NULL AS VARCHAR) AS expiry_date
FROM rows
