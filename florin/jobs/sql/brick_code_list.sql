-- Brick code list from the brick mapping.
SELECT DISTINCT CAST(33 AS INTEGER) AS code_list_id, brick_code, brick_description,
       CAST(NULL AS DATE) AS entry_date, CAST(NULL AS DATE) AS expiry_date, CAST(NULL AS DATE) AS change_date
FROM bricks
