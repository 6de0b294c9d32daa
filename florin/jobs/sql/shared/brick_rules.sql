-- Brick codes that each of the rules 1 to 7 finds for each product, as table ``codes``.
-- Words of a trade name: runs of characters that are not Unicode white space.
WITH p AS (
    SELECT DISTINCT product_id, group_code,
           coalesce(plant_registration_number, '') AS reg, combined_product
    FROM products
),
n AS (
    SELECT product_id, w[1] AS genus,
           CASE WHEN w[1] IS NULL THEN NULL
                WHEN w[2] IS NULL OR lower(w[2]) LIKE '%grp' THEN w[1]
                ELSE w[1] || ' ' || w[2] END AS gs
    FROM (SELECT product_id,
                 regexp_extract_all(combined_product, '[^\t\n\x0b\f\r\x{85}\p{Z}]+') AS w
          FROM p)
),
t AS (
    SELECT coalesce(pl.plant_registration_number, '') AS reg,
           coalesce(ge.latin_genus_name, '') AS lgn,
           CASE WHEN coalesce(s.lsn, '') LIKE '%Grp' THEN coalesce(ge.latin_genus_name, '')
                ELSE coalesce(ge.latin_genus_name, '') || ' ' || coalesce(s.lsn, '') END AS gs
    FROM plants pl
    JOIN genera ge ON coalesce(ge.genus_id, '') = coalesce(pl.genus_id, '')
    LEFT JOIN (SELECT coalesce(plant_registration_number, '') AS reg,
                      coalesce(species_id, '') AS sid,
                      coalesce(latin_species_name, '') AS lsn FROM species) s
      ON s.reg = coalesce(pl.plant_registration_number, '')
     AND s.sid = coalesce(pl.species_id, '')
),
g AS (
    SELECT group_code, gpc_application AS app,
           coalesce(genusspecies_name, '') AS gsname, coalesce(genus_name, '') AS gname,
           brick_code_through_group_code AS dflt
    FROM product_groups
),
b AS (
    SELECT brick_code, gpc_application AS app, coalesce(genus_species, '') AS name, match_on_x
    FROM bricks WHERE brick_code IS NOT NULL
),
codes AS (
    SELECT p.product_id, 1 AS rule, b.brick_code AS code FROM p
    JOIN g ON g.group_code = p.group_code JOIN t ON t.reg = p.reg
    JOIN b ON b.match_on_x = 'GS' AND b.app = g.app AND b.name = t.gs
    UNION
    SELECT p.product_id, 2, b.brick_code FROM p
    JOIN g ON g.group_code = p.group_code
    JOIN b ON b.match_on_x = 'GS' AND b.app = g.app AND b.name = g.gsname
    WHERE p.reg IN (SELECT reg FROM t)
    UNION
    SELECT p.product_id, 3, b.brick_code FROM p
    JOIN g ON g.group_code = p.group_code JOIN t ON t.reg = p.reg
    JOIN b ON b.match_on_x = 'G' AND b.app = g.app AND b.name = t.lgn
    UNION
    SELECT p.product_id, 4, b.brick_code FROM p
    JOIN g ON g.group_code = p.group_code
    JOIN b ON b.match_on_x = 'G' AND b.app = g.app AND b.name = g.gname
    WHERE p.reg IN (SELECT reg FROM t)
    UNION
    SELECT p.product_id, 5, b.brick_code FROM p
    JOIN n ON n.product_id = p.product_id JOIN g ON g.group_code = p.group_code
    JOIN b ON b.match_on_x = 'GS' AND b.app = g.app AND b.name = n.gs
    UNION
    SELECT p.product_id, 6, b.brick_code FROM p
    JOIN n ON n.product_id = p.product_id JOIN g ON g.group_code = p.group_code
    JOIN product_groups g2 ON g2.genusspecies_name = n.gs AND g2.gpc_application = g.app
    JOIN b ON b.match_on_x = 'G' AND b.name = n.genus
    UNION
    SELECT p.product_id, 7, g.dflt FROM p
    JOIN g ON g.group_code = p.group_code WHERE g.dflt IS NOT NULL
),
-- The first rule that finds a code gives its smallest one; rule 8 goes by the group code.
classified AS (
    SELECT p.product_id, p.group_code,
           CAST(coalesce(c.code, CASE WHEN p.group_code < 10700000 THEN 10006502
                                      WHEN p.group_code > 20000000 THEN 10006679
                                      ELSE 10006547 END) AS BIGINT) AS brick_code,
           CAST(coalesce(c.rule, 8) AS INTEGER) AS matched_rule
    FROM (SELECT DISTINCT product_id, group_code FROM products) p
    LEFT JOIN (SELECT product_id, min(rule) AS rule, arg_min(code, (rule, code)) AS code FROM codes GROUP BY 1) c
    USING (product_id)
)
