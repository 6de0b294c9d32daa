-- Segment, family and class lists from product group codes.
SELECT * FROM (
    SELECT CAST(CASE WHEN code % 1000000 = 0 THEN 30 WHEN code % 10000 = 0 THEN 31
                     WHEN code % 100 = 0 THEN 32 END AS INTEGER) AS code_list_id,
           code, description, CAST(NULL AS DATE) AS entry_date, CAST(NULL AS DATE) AS expiry_date,
           CAST(NULL AS DATE) AS change_date
    FROM (SELECT DISTINCT group_code AS code, dutch_group_description AS description FROM product_groups)
) WHERE code_list_id IS NOT NULL
