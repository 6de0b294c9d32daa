-- Per folder, the spreadsheet-like file nearest the top, then smallest path.
WITH f AS (
    SELECT DISTINCT source_file,
           array_to_string(string_split(source_file, '/')[1:3], '/') AS folder,
           length(source_file) - length(replace(source_file, '/', '')) AS depth,
           regexp_extract(source_file, '[^/]*$') AS name
    FROM gln_mutations
),
c AS (
    SELECT * FROM f
    WHERE contains(name, '.')
      AND lower(regexp_extract(name, '\.([^.]*)$', 1)) IN ('csv', 'xlsx', 'xls')
)
SELECT folder, arg_min(source_file, (depth, source_file)) AS source_file,
       CAST(min(depth) AS INTEGER) AS depth
FROM c GROUP BY folder
