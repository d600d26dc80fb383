SELECT
  (SELECT count(*) FROM typed_cases) AS case_rows_valid,
  (SELECT count(*) FROM typed_suspects) AS suspect_rows_valid,
  (SELECT count(*) FROM cases_checked WHERE NOT (p_year IS NOT NULL AND p_recorded IS NOT NULL AND p_attempted IS NOT NULL AND (clearance_pct IS NULL OR p_rate IS NOT NULL)))
  + (SELECT count(*) FROM suspects_checked WHERE NOT (p_key IS NOT NULL AND p_year IS NOT NULL AND p_suspects IS NOT NULL AND p_age_under_6 IS NOT NULL AND p_age_6_8 IS NOT NULL AND p_age_8_10 IS NOT NULL AND p_age_10_12 IS NOT NULL AND p_age_12_14 IS NOT NULL AND p_age_14_16 IS NOT NULL AND p_age_16_18 IS NOT NULL AND p_age_18_21 IS NOT NULL AND p_age_21_23 IS NOT NULL AND p_age_23_25 IS NOT NULL AND p_age_25_30 IS NOT NULL AND p_age_30_40 IS NOT NULL AND p_age_40_50 IS NOT NULL AND p_age_50_60 IS NOT NULL AND p_age_60_plus IS NOT NULL)) AS rows_rejected,
  (SELECT count(*) FROM typed_cases c JOIN typed_suspects s USING (area_id, key, year)) AS joined_rows,
  (SELECT count(*) FROM panel) AS panel_rows,
  (SELECT count(*) FROM (SELECT DISTINCT area_id, key FROM typed_cases INTERSECT SELECT DISTINCT area_id, key FROM typed_suspects)) AS common_keys,
  (SELECT count(*) FROM (SELECT area_id, key, count(DISTINCT year)::INTEGER AS n_years FROM panel
WHERE NOT contains(key, '*')
GROUP BY area_id, key
HAVING min(year) = 1993 AND max(year) = 2021 AND count(DISTINCT year) = 29)) AS complete_series
