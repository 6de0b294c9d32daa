-- Codes that products and plants refer to but no code list holds, with the products that each affects.
WITH broken AS (
    SELECT 'product_group' AS reference, CAST(group_code AS VARCHAR) AS code, product_id FROM products
    WHERE group_code NOT IN (SELECT group_code FROM product_groups WHERE group_code IS NOT NULL)
    UNION ALL
    SELECT 'product_plant', plant_registration_number, product_id FROM products
    WHERE plant_registration_number <> '' AND plant_registration_number NOT IN (SELECT plant_registration_number FROM plants)
    UNION ALL
    SELECT 'plant_genus', genus_id, product_id
    FROM plants LEFT JOIN products ON products.plant_registration_number = plants.plant_registration_number AND plants.plant_registration_number <> ''
    WHERE genus_id <> '' AND NOT EXISTS (SELECT 1 FROM genera WHERE genera.genus_id = plants.genus_id)
    UNION ALL
    SELECT 'plant_species', species_id, product_id
    FROM plants LEFT JOIN products ON products.plant_registration_number = plants.plant_registration_number AND plants.plant_registration_number <> ''
    WHERE species_id <> '' AND NOT EXISTS (
        SELECT 1 FROM species s WHERE s.plant_registration_number = plants.plant_registration_number AND s.species_id = plants.species_id)
)
SELECT reference, code, count(DISTINCT product_id) AS products FROM broken GROUP BY reference, code
