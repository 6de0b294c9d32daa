-- Periods of every registered GLN: each mutation holds until the GLN's next one, ended ones give no row.
-- include shared/register_periods.sql
SELECT gln, valid_from, valid_to, r.source_file, r.row_idx, r.company_name
FROM p
WHERE coalesce(length(regexp_replace(r.expiry_date, '^[\t\n\x0b\f\r\x{85}\p{Z}]+|[\t\n\x0b\f\r\x{85}\p{Z}]+$', '', 'g')), 0) = 0
