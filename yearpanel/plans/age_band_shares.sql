WITH t AS (
  SELECT year, sum(suspects)::BIGINT AS total, sum(age_under_6)::BIGINT AS age_under_6, sum(age_6_8)::BIGINT AS age_6_8, sum(age_8_10)::BIGINT AS age_8_10, sum(age_10_12)::BIGINT AS age_10_12, sum(age_12_14)::BIGINT AS age_12_14, sum(age_14_16)::BIGINT AS age_14_16, sum(age_16_18)::BIGINT AS age_16_18, sum(age_18_21)::BIGINT AS age_18_21, sum(age_21_23)::BIGINT AS age_21_23, sum(age_23_25)::BIGINT AS age_23_25, sum(age_25_30)::BIGINT AS age_25_30, sum(age_30_40)::BIGINT AS age_30_40, sum(age_40_50)::BIGINT AS age_40_50, sum(age_50_60)::BIGINT AS age_50_60, sum(age_60_plus)::BIGINT AS age_60_plus FROM panel WHERE key = '------' GROUP BY year
),
long AS (UNPIVOT t ON age_under_6, age_6_8, age_8_10, age_10_12, age_12_14, age_14_16, age_16_18, age_18_21, age_21_23, age_23_25, age_25_30, age_30_40, age_40_50, age_50_60, age_60_plus INTO NAME band VALUE band_suspects)
SELECT year, band, band_suspects::BIGINT AS band_suspects,
       CASE WHEN total = 0 THEN NULL ELSE band_suspects::DOUBLE / total END AS share
FROM long
