-- Products per group code, split into specific rules 1-7 and the range fallback.
-- include shared/brick_rules.sql
SELECT group_code, count(*) AS products,
       count(*) FILTER (WHERE matched_rule < 8) AS specific,
       count(*) FILTER (WHERE matched_rule = 8) AS fallback
FROM classified GROUP BY group_code
