-- Fallback brick from the range of each product's group code.
SELECT product_id,
       CAST(CASE WHEN max(group_code) < 10700000 THEN 10006502
                 WHEN max(group_code) > 20000000 THEN 10006679
                 ELSE 10006547 END AS BIGINT) AS brick_code
FROM products GROUP BY product_id
