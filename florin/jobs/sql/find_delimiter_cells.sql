-- Company feed cells holding a semicolon.
WITH rows AS (
    SELECT DISTINCT ON (source_file, row_idx) *
    FROM gln_mutations
    WHERE contains(lower(regexp_extract(source_file, '[^/]*$')), 'bedrijfscodering_')
)
SELECT source_file, row_idx, col AS "column", value
FROM (UNPIVOT (SELECT source_file, row_idx, "Sector_code", "Record_ID", "GLN_code_requester", "FH_registration_nr", "FHA_registration_nr", "Plantion_registration_nr", "chamber_registration_number", "coc_branch_number", "phytosanitary_registration_number", "company_role_code", "company_location_level_code", "company_name", "alternative_company_name", "street_name", "street_number", "street_number_suffix", "postal_identification_code", "city_name", "country_name_code", "country_prod_code", "GLN_company_address_code", "GLN_company_address_code_organisation", "entry_date", "expiry_date", "change_date_time", "request_date_time" FROM rows)
      ON COLUMNS(* EXCLUDE (source_file, row_idx)) INTO NAME col VALUE value)
WHERE contains(value, ';')
