SELECT c.area_id, c.key, c.year, c.cases, c.attempts, c.clearance_rate, s.suspects, s.age_under_6, s.age_6_8, s.age_8_10, s.age_10_12, s.age_12_14, s.age_14_16, s.age_16_18, s.age_18_21, s.age_21_23, s.age_23_25, s.age_25_30, s.age_30_40, s.age_40_50, s.age_50_60, s.age_60_plus
FROM typed_cases c JOIN typed_suspects s USING (area_id, key, year)
