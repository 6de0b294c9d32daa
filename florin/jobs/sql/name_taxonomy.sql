-- Trade-name genus-species with the application of each matching product group.
WITH n AS (
    SELECT product_id, w[1] AS genus,
           CASE WHEN w[1] IS NULL THEN NULL
                WHEN w[2] IS NULL OR lower(w[2]) LIKE '%grp' THEN w[1]
                ELSE w[1] || ' ' || w[2] END AS genus_species
    FROM (SELECT product_id,
                 regexp_extract_all(any_value(combined_product), '[^\t\n\x0b\f\r\x{85}\p{Z}]+') AS w
          FROM products GROUP BY product_id)
)
SELECT n.product_id, n.genus, n.genus_species, g.gpc_application
FROM n LEFT JOIN product_groups g ON g.genusspecies_name = n.genus_species
