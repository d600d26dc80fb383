SELECT area_id, key, list(year ORDER BY year) AS years, list(value ORDER BY year) AS "values"
FROM trend GROUP BY area_id, key
