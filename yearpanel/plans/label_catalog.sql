WITH
series AS (SELECT area_id, key, count(DISTINCT year)::INTEGER AS n_years FROM panel
WHERE NOT contains(key, '*')
GROUP BY area_id, key
HAVING min(year) = 1993 AND max(year) = 2021 AND count(DISTINCT year) = 29),
labels AS (SELECT key, label FROM typed_cases
           QUALIFY row_number() OVER (PARTITION BY key ORDER BY year DESC, label DESC NULLS LAST) = 1)
SELECT s.area_id, s.key, l.label FROM series s LEFT JOIN labels l USING (key)
ORDER BY s.key, s.area_id
