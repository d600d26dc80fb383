-- Complete statement: the panel views over rows released up to the end of 2012.
WITH
cases_checked AS (
  SELECT *,
    CASE WHEN offence IS NOT NULL THEN array_to_string(list_transform(range(octet_length(offence)), lambda i: CASE WHEN ('0x' || substr(hex(offence), 2 * i + 1, 2))::INTEGER BETWEEN 128 AND 159 THEN ['€', '�', '‚', 'ƒ', '„', '…', '†', '‡', 'ˆ', '‰', 'Š', '‹', 'Œ', '�', 'Ž', '�', '�', '‘', '’', '“', '”', '•', '–', '—', '˜', '™', 'š', '›', 'œ', '�', 'ž', 'Ÿ'][('0x' || substr(hex(offence), 2 * i + 1, 2))::INTEGER - 127] ELSE chr(('0x' || substr(hex(offence), 2 * i + 1, 2))::INTEGER) END), '') END AS label_text,
    CASE WHEN regexp_full_match(trim(replace(year, ',', '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(year, ',', '')) AS INTEGER) END AS p_year,
    CASE WHEN regexp_full_match(trim(replace(recorded, ',', '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(recorded, ',', '')) AS INTEGER) END AS p_recorded,
    CASE WHEN regexp_full_match(trim(replace(attempted, ',', '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(attempted, ',', '')) AS INTEGER) END AS p_attempted,
    CASE WHEN regexp_full_match(trim(clearance_pct), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(clearance_pct) AS DOUBLE) END AS p_rate
  FROM (SELECT * FROM case_rows WHERE released_at <= TIMESTAMP '2012-12-31 23:59:59.999999')
),
typed_cases AS (
  SELECT area_id, key, label_text AS label, p_year AS year, p_recorded AS cases,
         p_attempted AS attempts, p_rate AS clearance_rate, released_at
  FROM cases_checked
  WHERE p_year IS NOT NULL AND p_recorded IS NOT NULL AND p_attempted IS NOT NULL
    AND (clearance_pct IS NULL OR p_rate IS NOT NULL)
),
suspects_checked AS (
  SELECT *,
    CASE WHEN length(key) < 6 THEN CASE WHEN regexp_full_match(key, '-?[0-9]+') THEN printf('%06d', TRY_CAST(key AS INTEGER)) END ELSE replace(key, '.00E+', '**') END AS p_key,
    CASE WHEN regexp_full_match(trim(replace(year, ',', '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(year, ',', '')) AS INTEGER) END AS p_year,
    CASE WHEN regexp_full_match(trim(replace(suspects, ',', '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(suspects, ',', '')) AS INTEGER) END AS p_suspects,
    CASE WHEN regexp_full_match(trim(replace(age_under_6, ',', '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(age_under_6, ',', '')) AS INTEGER) END AS p_age_under_6,
    CASE WHEN regexp_full_match(trim(replace(age_6_8, ',', '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(age_6_8, ',', '')) AS INTEGER) END AS p_age_6_8,
    CASE WHEN regexp_full_match(trim(replace(age_8_10, ',', '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(age_8_10, ',', '')) AS INTEGER) END AS p_age_8_10,
    CASE WHEN regexp_full_match(trim(replace(age_10_12, ',', '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(age_10_12, ',', '')) AS INTEGER) END AS p_age_10_12,
    CASE WHEN regexp_full_match(trim(replace(age_12_14, ',', '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(age_12_14, ',', '')) AS INTEGER) END AS p_age_12_14,
    CASE WHEN regexp_full_match(trim(replace(age_14_16, ',', '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(age_14_16, ',', '')) AS INTEGER) END AS p_age_14_16,
    CASE WHEN regexp_full_match(trim(replace(age_16_18, ',', '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(age_16_18, ',', '')) AS INTEGER) END AS p_age_16_18,
    CASE WHEN regexp_full_match(trim(replace(age_18_21, ',', '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(age_18_21, ',', '')) AS INTEGER) END AS p_age_18_21,
    CASE WHEN regexp_full_match(trim(replace(age_21_23, ',', '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(age_21_23, ',', '')) AS INTEGER) END AS p_age_21_23,
    CASE WHEN regexp_full_match(trim(replace(age_23_25, ',', '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(age_23_25, ',', '')) AS INTEGER) END AS p_age_23_25,
    CASE WHEN regexp_full_match(trim(replace(age_25_30, ',', '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(age_25_30, ',', '')) AS INTEGER) END AS p_age_25_30,
    CASE WHEN regexp_full_match(trim(replace(age_30_40, ',', '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(age_30_40, ',', '')) AS INTEGER) END AS p_age_30_40,
    CASE WHEN regexp_full_match(trim(replace(age_40_50, ',', '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(age_40_50, ',', '')) AS INTEGER) END AS p_age_40_50,
    CASE WHEN regexp_full_match(trim(replace(age_50_60, ',', '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(age_50_60, ',', '')) AS INTEGER) END AS p_age_50_60,
    CASE WHEN regexp_full_match(trim(replace(age_60_plus, ',', '')), '[+-]?[0-9]+') THEN TRY_CAST(trim(replace(age_60_plus, ',', '')) AS INTEGER) END AS p_age_60_plus
  FROM (SELECT * FROM suspect_rows WHERE released_at <= TIMESTAMP '2012-12-31 23:59:59.999999')
),
typed_suspects AS (
  SELECT area_id, p_key AS key, offence AS label, p_year AS year, p_suspects AS suspects, p_age_under_6 AS age_under_6, p_age_6_8 AS age_6_8, p_age_8_10 AS age_8_10, p_age_10_12 AS age_10_12, p_age_12_14 AS age_12_14, p_age_14_16 AS age_14_16, p_age_16_18 AS age_16_18, p_age_18_21 AS age_18_21, p_age_21_23 AS age_21_23, p_age_23_25 AS age_23_25, p_age_25_30 AS age_25_30, p_age_30_40 AS age_30_40, p_age_40_50 AS age_40_50, p_age_50_60 AS age_50_60, p_age_60_plus AS age_60_plus, released_at
  FROM suspects_checked
  WHERE p_key IS NOT NULL AND p_year IS NOT NULL AND p_suspects IS NOT NULL AND p_age_under_6 IS NOT NULL AND p_age_6_8 IS NOT NULL AND p_age_8_10 IS NOT NULL AND p_age_10_12 IS NOT NULL AND p_age_12_14 IS NOT NULL AND p_age_14_16 IS NOT NULL AND p_age_16_18 IS NOT NULL AND p_age_18_21 IS NOT NULL AND p_age_21_23 IS NOT NULL AND p_age_23_25 IS NOT NULL AND p_age_25_30 IS NOT NULL AND p_age_30_40 IS NOT NULL AND p_age_40_50 IS NOT NULL AND p_age_50_60 IS NOT NULL AND p_age_60_plus IS NOT NULL
),
latest_cases AS (
  SELECT * FROM typed_cases
  QUALIFY row_number() OVER (PARTITION BY area_id, key, year
    ORDER BY released_at DESC, cases DESC, attempts DESC, clearance_rate DESC NULLS LAST) = 1
),
latest_suspects AS (
  SELECT * FROM typed_suspects
  QUALIFY row_number() OVER (PARTITION BY area_id, key, year
    ORDER BY released_at DESC, suspects DESC, age_under_6 DESC, age_6_8 DESC, age_8_10 DESC, age_10_12 DESC, age_12_14 DESC, age_14_16 DESC, age_16_18 DESC, age_18_21 DESC, age_21_23 DESC, age_23_25 DESC, age_25_30 DESC, age_30_40 DESC, age_40_50 DESC, age_50_60 DESC, age_60_plus DESC) = 1
),
panel AS (
  SELECT c.area_id, c.key, c.year, c.cases, c.attempts, c.clearance_rate, s.suspects, s.age_under_6, s.age_6_8, s.age_8_10, s.age_10_12, s.age_12_14, s.age_14_16, s.age_16_18, s.age_18_21, s.age_21_23, s.age_23_25, s.age_25_30, s.age_30_40, s.age_40_50, s.age_50_60, s.age_60_plus
  FROM latest_cases c JOIN latest_suspects s USING (area_id, key, year)
),
trend_clipped AS (
  SELECT area_id, key, year, suspects FROM panel
  WHERE NOT contains(key, '*') AND year BETWEEN 2005 AND 2017
),
trend_kept AS (
  SELECT area_id, key, max(suspects) AS peak FROM trend_clipped
  GROUP BY area_id, key HAVING count(DISTINCT year) = 13
),
curves AS (
  SELECT c.area_id, c.key, c.year,
         CASE WHEN k.peak = 0 THEN NULL ELSE c.suspects::DOUBLE / k.peak END AS value
  FROM trend_clipped c JOIN trend_kept k USING (area_id, key)
),
trend AS (
  SELECT area_id, key, year, value, false AS is_mean FROM curves
  UNION ALL
  SELECT NULL::BIGINT, 'averages', y.year::INTEGER, avg(c.value), true
  FROM range(2005, 2018) y(year) LEFT JOIN curves c ON c.year = y.year
  GROUP BY y.year
)
SELECT area_id, key, year, cases, attempts, clearance_rate, suspects, age_under_6, age_6_8, age_8_10, age_10_12, age_12_14, age_14_16, age_16_18, age_18_21, age_21_23, age_23_25, age_25_30, age_30_40, age_40_50, age_50_60, age_60_plus FROM panel
