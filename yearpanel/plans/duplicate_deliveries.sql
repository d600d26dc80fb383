SELECT 'cases' AS source, area_id, key AS raw_key, year, released_at, source_file, count(*) AS copies
FROM case_rows GROUP BY key, offence, year, recorded, per_100k, attempted, attempted_pct, weapon_threatened, weapon_used, clearance_pct, cleared, area_id, released_at, source_file HAVING count(*) >= 2
UNION ALL
SELECT 'suspects' AS source, area_id, key AS raw_key, year, released_at, source_file, count(*) AS copies
FROM suspect_rows GROUP BY key, offence, year, suspects, age_under_6, age_6_8, age_8_10, age_10_12, age_12_14, children_total, children_pct, age_14_16, age_16_18, juveniles_total, juveniles_pct, age_18_21, young_adults_total, young_adults_pct, adults_total, age_21_23, age_23_25, age_21_25_total, age_21_25_pct, age_25_30, age_30_40, age_40_50, age_50_60, age_60_plus, area_id, released_at, source_file HAVING count(*) >= 2
