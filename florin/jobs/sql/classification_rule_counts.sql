-- Products settled by each rule, with the share of all products.
-- include shared/brick_rules.sql
SELECT CAST(r.rule AS INTEGER) AS matched_rule, count(c.product_id) AS products,
       CASE WHEN (SELECT count(*) FROM classified) > 0
            THEN count(c.product_id) / (SELECT count(*) FROM classified) ELSE 0.0 END AS share
FROM range(1, 9) r(rule) LEFT JOIN classified c ON c.matched_rule = r.rule
GROUP BY r.rule
