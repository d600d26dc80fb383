SELECT area_id, key, count(DISTINCT year)::INTEGER AS n_years FROM panel
WHERE NOT contains(key, '*')
GROUP BY area_id, key
HAVING min(year) = 1993 AND max(year) = 2021 AND count(DISTINCT year) = 29
