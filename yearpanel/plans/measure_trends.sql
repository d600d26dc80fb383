WITH
long AS (
  UNPIVOT (SELECT area_id, key, year, cases, attempts, suspects, age_under_6, age_6_8, age_8_10, age_10_12, age_12_14, age_14_16, age_16_18, age_18_21, age_21_23, age_23_25, age_25_30, age_30_40, age_40_50, age_50_60, age_60_plus FROM panel WHERE NOT contains(key, '*') AND year BETWEEN 2005 AND 2017)
  ON cases, attempts, suspects, age_under_6, age_6_8, age_8_10, age_10_12, age_12_14, age_14_16, age_16_18, age_18_21, age_21_23, age_23_25, age_25_30, age_30_40, age_40_50, age_50_60, age_60_plus INTO NAME measure VALUE m
),
kept AS (
  SELECT measure, area_id, key, max(m) AS peak FROM long GROUP BY ALL HAVING count(DISTINCT year) = 13
),
mc AS (
  SELECT l.measure, l.area_id, l.key, l.year, CASE WHEN k.peak = 0 THEN NULL ELSE l.m::DOUBLE / k.peak END AS value
  FROM long l JOIN kept k USING (measure, area_id, key)
),
spine AS (
  SELECT measure, y.year::INTEGER AS year
  FROM (SELECT unnest(['cases', 'attempts', 'suspects', 'age_under_6', 'age_6_8', 'age_8_10', 'age_10_12', 'age_12_14', 'age_14_16', 'age_16_18', 'age_18_21', 'age_21_23', 'age_23_25', 'age_25_30', 'age_30_40', 'age_40_50', 'age_50_60', 'age_60_plus']) AS measure), range(2005, 2018) y(year)
)
SELECT measure, area_id, key, year, value, false AS is_mean FROM mc
UNION ALL
SELECT s.measure, NULL::BIGINT, 'averages', s.year, avg(mc.value), true
FROM spine s LEFT JOIN mc ON mc.measure = s.measure AND mc.year = s.year
GROUP BY s.measure, s.year
