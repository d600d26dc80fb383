SELECT
  (SELECT count(*) FROM (SELECT area_id, key, count(DISTINCT year)::INTEGER AS n_years FROM panel
WHERE NOT contains(key, '*')
GROUP BY area_id, key
HAVING min(year) = 1993 AND max(year) = 2021 AND count(DISTINCT year) = 29)) AS exact_complete,
  (SELECT count(*) FROM (SELECT area_id, key, min(year) AS first_year, max(year) AS last_year FROM panel
WHERE NOT contains(key, '*')
GROUP BY area_id, key
HAVING count(DISTINCT year) FILTER (WHERE year BETWEEN 2005 AND 2017) = 13)) AS covering,
  (SELECT count(*) FROM (SELECT DISTINCT area_id, key FROM panel)) AS all_series
