SELECT * FROM (SELECT 'cases' AS source, area_id, source_file, released_at, key AS raw_key,
  CASE WHEN p_year IS NULL THEN 'year' WHEN p_recorded IS NULL THEN 'recorded' WHEN p_attempted IS NULL THEN 'attempted' WHEN clearance_pct IS NOT NULL AND p_rate IS NULL THEN 'clearance_pct' END AS first_bad_column,
  ((CASE WHEN p_year IS NULL THEN 1 ELSE 0 END) + (CASE WHEN p_recorded IS NULL THEN 1 ELSE 0 END) + (CASE WHEN p_attempted IS NULL THEN 1 ELSE 0 END) + (CASE WHEN clearance_pct IS NOT NULL AND p_rate IS NULL THEN 1 ELSE 0 END))::INTEGER AS n_bad FROM cases_checked) WHERE n_bad > 0
UNION ALL
SELECT * FROM (SELECT 'suspects' AS source, area_id, source_file, released_at, key AS raw_key,
  CASE WHEN p_key IS NULL THEN 'key' WHEN p_year IS NULL THEN 'year' WHEN p_suspects IS NULL THEN 'suspects' WHEN p_age_under_6 IS NULL THEN 'age_under_6' WHEN p_age_6_8 IS NULL THEN 'age_6_8' WHEN p_age_8_10 IS NULL THEN 'age_8_10' WHEN p_age_10_12 IS NULL THEN 'age_10_12' WHEN p_age_12_14 IS NULL THEN 'age_12_14' WHEN p_age_14_16 IS NULL THEN 'age_14_16' WHEN p_age_16_18 IS NULL THEN 'age_16_18' WHEN p_age_18_21 IS NULL THEN 'age_18_21' WHEN p_age_21_23 IS NULL THEN 'age_21_23' WHEN p_age_23_25 IS NULL THEN 'age_23_25' WHEN p_age_25_30 IS NULL THEN 'age_25_30' WHEN p_age_30_40 IS NULL THEN 'age_30_40' WHEN p_age_40_50 IS NULL THEN 'age_40_50' WHEN p_age_50_60 IS NULL THEN 'age_50_60' WHEN p_age_60_plus IS NULL THEN 'age_60_plus' END AS first_bad_column,
  ((CASE WHEN p_key IS NULL THEN 1 ELSE 0 END) + (CASE WHEN p_year IS NULL THEN 1 ELSE 0 END) + (CASE WHEN p_suspects IS NULL THEN 1 ELSE 0 END) + (CASE WHEN p_age_under_6 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN p_age_6_8 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN p_age_8_10 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN p_age_10_12 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN p_age_12_14 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN p_age_14_16 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN p_age_16_18 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN p_age_18_21 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN p_age_21_23 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN p_age_23_25 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN p_age_25_30 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN p_age_30_40 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN p_age_40_50 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN p_age_50_60 IS NULL THEN 1 ELSE 0 END) + (CASE WHEN p_age_60_plus IS NULL THEN 1 ELSE 0 END))::INTEGER AS n_bad FROM suspects_checked) WHERE n_bad > 0
