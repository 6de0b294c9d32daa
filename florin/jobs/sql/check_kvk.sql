-- Present KvK numbers that are not exactly eight digits once stripped.
WITH rows AS (
    SELECT DISTINCT ON (source_file, row_idx) *
    FROM gln_mutations
    WHERE contains(lower(regexp_extract(source_file, '[^/]*$')), 'bedrijfscodering_')
)
SELECT source_file, row_idx, regexp_replace(chamber_registration_number, '^[\t\n\x0b\f\r\x{85}\p{Z}]+|[\t\n\x0b\f\r\x{85}\p{Z}]+$', '', 'g') AS value
FROM rows
WHERE chamber_registration_number IS NOT NULL
  AND NOT regexp_full_match(regexp_replace(chamber_registration_number, '^[\t\n\x0b\f\r\x{85}\p{Z}]+|[\t\n\x0b\f\r\x{85}\p{Z}]+$', '', 'g'), '[0-9]{8}')
