-- Brick per product through the eight ordered rules, stated rule by rule.
-- include shared/brick_rules.sql
SELECT product_id, brick_code, matched_rule FROM classified
