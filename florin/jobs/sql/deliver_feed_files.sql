-- Rows and least number of 65,535-row files per delivery.
WITH rows AS (
    SELECT DISTINCT ON (source_file, row_idx) *
    FROM gln_mutations
    WHERE contains(lower(regexp_extract(source_file, '[^/]*$')), 'bedrijfscodering_')
),
loc AS (
    SELECT DISTINCT ON (source_file, row_idx) *
    FROM gln_mutations
    WHERE contains(lower(regexp_extract(source_file, '[^/]*$')), 'locatiecodering_')
),
d AS (
    SELECT 'company' AS feed, 'all' AS status FROM rows
    UNION ALL
    SELECT 'location', CASE WHEN expiry_date IS NULL THEN 'in' ELSE 'uit' END FROM loc
)
SELECT feed, status, count(*) AS rows, CAST(ceil(count(*) / 65535.0) AS BIGINT) AS files
FROM d GROUP BY feed, status
