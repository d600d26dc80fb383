SELECT p.area_id, p.key, p.year, p.cases, a.population,
       CASE WHEN a.population IS NULL OR a.population = 0 THEN NULL ELSE p.cases * 100000.0::DOUBLE / a.population END AS rate_per_100k
FROM panel p LEFT JOIN areas a USING (area_id)
