SELECT 'cases' AS source, area_id, source_file, released_at, key AS raw_key, 'year' AS "column", year AS value FROM cases_checked WHERE p_year IS NULL
UNION ALL
SELECT 'cases' AS source, area_id, source_file, released_at, key AS raw_key, 'recorded' AS "column", recorded AS value FROM cases_checked WHERE p_recorded IS NULL
UNION ALL
SELECT 'cases' AS source, area_id, source_file, released_at, key AS raw_key, 'attempted' AS "column", attempted AS value FROM cases_checked WHERE p_attempted IS NULL
UNION ALL
SELECT 'cases' AS source, area_id, source_file, released_at, key AS raw_key, 'clearance_pct' AS "column", clearance_pct AS value FROM cases_checked WHERE clearance_pct IS NOT NULL AND p_rate IS NULL
UNION ALL
SELECT 'suspects' AS source, area_id, source_file, released_at, key AS raw_key, 'key' AS "column", key AS value FROM suspects_checked WHERE p_key IS NULL
UNION ALL
SELECT 'suspects' AS source, area_id, source_file, released_at, key AS raw_key, 'year' AS "column", year AS value FROM suspects_checked WHERE p_year IS NULL
UNION ALL
SELECT 'suspects' AS source, area_id, source_file, released_at, key AS raw_key, 'suspects' AS "column", suspects AS value FROM suspects_checked WHERE p_suspects IS NULL
UNION ALL
SELECT 'suspects' AS source, area_id, source_file, released_at, key AS raw_key, 'age_under_6' AS "column", age_under_6 AS value FROM suspects_checked WHERE p_age_under_6 IS NULL
UNION ALL
SELECT 'suspects' AS source, area_id, source_file, released_at, key AS raw_key, 'age_6_8' AS "column", age_6_8 AS value FROM suspects_checked WHERE p_age_6_8 IS NULL
UNION ALL
SELECT 'suspects' AS source, area_id, source_file, released_at, key AS raw_key, 'age_8_10' AS "column", age_8_10 AS value FROM suspects_checked WHERE p_age_8_10 IS NULL
UNION ALL
SELECT 'suspects' AS source, area_id, source_file, released_at, key AS raw_key, 'age_10_12' AS "column", age_10_12 AS value FROM suspects_checked WHERE p_age_10_12 IS NULL
UNION ALL
SELECT 'suspects' AS source, area_id, source_file, released_at, key AS raw_key, 'age_12_14' AS "column", age_12_14 AS value FROM suspects_checked WHERE p_age_12_14 IS NULL
UNION ALL
SELECT 'suspects' AS source, area_id, source_file, released_at, key AS raw_key, 'age_14_16' AS "column", age_14_16 AS value FROM suspects_checked WHERE p_age_14_16 IS NULL
UNION ALL
SELECT 'suspects' AS source, area_id, source_file, released_at, key AS raw_key, 'age_16_18' AS "column", age_16_18 AS value FROM suspects_checked WHERE p_age_16_18 IS NULL
UNION ALL
SELECT 'suspects' AS source, area_id, source_file, released_at, key AS raw_key, 'age_18_21' AS "column", age_18_21 AS value FROM suspects_checked WHERE p_age_18_21 IS NULL
UNION ALL
SELECT 'suspects' AS source, area_id, source_file, released_at, key AS raw_key, 'age_21_23' AS "column", age_21_23 AS value FROM suspects_checked WHERE p_age_21_23 IS NULL
UNION ALL
SELECT 'suspects' AS source, area_id, source_file, released_at, key AS raw_key, 'age_23_25' AS "column", age_23_25 AS value FROM suspects_checked WHERE p_age_23_25 IS NULL
UNION ALL
SELECT 'suspects' AS source, area_id, source_file, released_at, key AS raw_key, 'age_25_30' AS "column", age_25_30 AS value FROM suspects_checked WHERE p_age_25_30 IS NULL
UNION ALL
SELECT 'suspects' AS source, area_id, source_file, released_at, key AS raw_key, 'age_30_40' AS "column", age_30_40 AS value FROM suspects_checked WHERE p_age_30_40 IS NULL
UNION ALL
SELECT 'suspects' AS source, area_id, source_file, released_at, key AS raw_key, 'age_40_50' AS "column", age_40_50 AS value FROM suspects_checked WHERE p_age_40_50 IS NULL
UNION ALL
SELECT 'suspects' AS source, area_id, source_file, released_at, key AS raw_key, 'age_50_60' AS "column", age_50_60 AS value FROM suspects_checked WHERE p_age_50_60 IS NULL
UNION ALL
SELECT 'suspects' AS source, area_id, source_file, released_at, key AS raw_key, 'age_60_plus' AS "column", age_60_plus AS value FROM suspects_checked WHERE p_age_60_plus IS NULL
