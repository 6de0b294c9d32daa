-- Products for which rule 7 alone yields a brick, with its smallest code.
-- include shared/brick_rules.sql
SELECT product_id, CAST(min(code) AS BIGINT) AS brick_code FROM codes WHERE rule = 7 GROUP BY product_id
