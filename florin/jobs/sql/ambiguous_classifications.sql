-- Products whose winning rule finds several bricks, with all its codes.
-- include shared/brick_rules.sql
SELECT c.product_id, c.matched_rule, list_sort(list(CAST(codes.code AS BIGINT))) AS brick_codes
FROM classified c JOIN codes ON codes.product_id = c.product_id AND codes.rule = c.matched_rule
GROUP BY c.product_id, c.matched_rule HAVING count(*) > 1
