SELECT area_id, key, year, cases, attempts, clearance_rate, suspects, age_under_6, age_6_8, age_8_10, age_10_12, age_12_14, age_14_16, age_16_18, age_18_21, age_21_23, age_23_25, age_25_30, age_30_40, age_40_50, age_50_60, age_60_plus FROM panel
