-- Company rows with a location GLN but a null address part.
WITH rows AS (
    SELECT DISTINCT ON (source_file, row_idx) *
    FROM gln_mutations
    WHERE contains(lower(regexp_extract(source_file, '[^/]*$')), 'bedrijfscodering_')
)
SELECT source_file, row_idx, 'street_name' AS "column" FROM rows
WHERE GLN_company_address_code IS NOT NULL AND street_name IS NULL
UNION ALL SELECT source_file, row_idx, 'street_number' FROM rows
WHERE GLN_company_address_code IS NOT NULL AND street_number IS NULL
UNION ALL SELECT source_file, row_idx, 'postal_identification_code' FROM rows
WHERE GLN_company_address_code IS NOT NULL AND postal_identification_code IS NULL
UNION ALL SELECT source_file, row_idx, 'city_name' FROM rows
WHERE GLN_company_address_code IS NOT NULL AND city_name IS NULL
