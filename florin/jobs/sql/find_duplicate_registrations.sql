-- Company rows sharing an FH number within their file (null equals null).
WITH rows AS (
    SELECT DISTINCT ON (source_file, row_idx) *
    FROM gln_mutations
    WHERE contains(lower(regexp_extract(source_file, '[^/]*$')), 'bedrijfscodering_')
)
SELECT r.source_file, r.row_idx, r.FH_registration_nr
FROM rows r
JOIN (SELECT source_file, FH_registration_nr FROM rows
      GROUP BY ALL HAVING count(*) > 1) d
  ON d.source_file = r.source_file
 AND d.FH_registration_nr IS NOT DISTINCT FROM r.FH_registration_nr
