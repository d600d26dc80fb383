WITH kept AS (SELECT area_id, key, min(year) AS first_year, max(year) AS last_year FROM panel
WHERE NOT contains(key, '*')
GROUP BY area_id, key
HAVING count(DISTINCT year) FILTER (WHERE year BETWEEN 2005 AND 2017) = 13)
SELECT p.area_id, p.year, p.suspects FROM panel p JOIN kept k ON p.area_id = k.area_id AND p.key = k.key
WHERE p.key = '100000' AND p.year BETWEEN 2005 AND 2017
