-- Registered plants with genus, species and genus-species label.
SELECT coalesce(pl.plant_registration_number, '') AS plant_registration_number,
       coalesce(pl.genus_id, '') AS genus_id,
       coalesce(ge.latin_genus_name, '') AS latin_genus_name,
       coalesce(pl.species_id, '') AS species_id,
       s.lsn AS latin_species_name,
       CASE WHEN coalesce(s.lsn, '') LIKE '%Grp' THEN coalesce(ge.latin_genus_name, '')
            ELSE coalesce(ge.latin_genus_name, '') || ' ' || coalesce(s.lsn, '') END AS genus_species
FROM plants pl
JOIN genera ge ON coalesce(ge.genus_id, '') = coalesce(pl.genus_id, '')
LEFT JOIN (SELECT coalesce(plant_registration_number, '') AS reg, coalesce(species_id, '') AS sid,
                  coalesce(latin_species_name, '') AS lsn FROM species) s
  ON s.reg = coalesce(pl.plant_registration_number, '') AND s.sid = coalesce(pl.species_id, '')
