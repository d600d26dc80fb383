SELECT area_id, key, min(year) AS first_year, max(year) AS last_year FROM panel
WHERE NOT contains(key, '*')
GROUP BY area_id, key
HAVING count(DISTINCT year) FILTER (WHERE year BETWEEN 2005 AND 2017) = 13
