SELECT a.level, p.key, p.year, sum(p.cases)::bigint AS cases,
    sum(p.clearance_rate * p.cases) / sum(p.cases) AS clearance_rate, count(*) AS n_areas
FROM panel p LEFT JOIN areas a ON a.area_id = p.area_id
WHERE p.clearance_rate IS NOT NULL AND p.cases > 0
GROUP BY a.level, p.key, p.year
