SELECT area_id, key, min(year) AS first_year, max(year) AS last_year, count(*)::INTEGER AS n_years,
       (max(year) - min(year) + 1 - count(*))::INTEGER AS n_missing,
       (NOT contains(key, '*') AND min(year) = 1993 AND max(year) = 2021 AND count(*) = 29) AS exact_export_years,
       (NOT contains(key, '*') AND count(*) FILTER (WHERE year BETWEEN 2005 AND 2017) = 13) AS covers_trend_years
FROM panel
GROUP BY area_id, key
