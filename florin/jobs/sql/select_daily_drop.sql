-- The drop file per feed and day: latest modification, then greatest path.
WITH f AS (SELECT DISTINCT source_file, file_modified FROM gln_mutations),
c AS (
    SELECT 'bedrijfscodering' AS feed, unnest(list_distinct(regexp_extract_all(
               lower(regexp_extract(source_file, '[^/]*$')), 'bedrijfscodering_([0-9]{8})\.', 1))) AS drop_day,
           source_file, file_modified FROM f
    UNION ALL
    SELECT 'locatiecodering', unnest(list_distinct(regexp_extract_all(
               lower(regexp_extract(source_file, '[^/]*$')), 'locatiecodering_([0-9]{8})\.', 1))),
           source_file, file_modified FROM f
)
SELECT feed, drop_day,
       arg_max(source_file, (file_modified, source_file)) AS source_file,
       max(file_modified) AS file_modified
FROM c GROUP BY feed, drop_day
