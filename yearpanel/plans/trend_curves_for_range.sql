WITH chosen AS (
    SELECT area_id, key, year, clearance_rate AS rate FROM panel WHERE NOT contains(key, '*') AND year BETWEEN 1988 AND 1997
), peaks AS (
    SELECT area_id, key, max(rate) AS peak FROM chosen GROUP BY area_id, key HAVING count(DISTINCT year) = 10
), scaled AS (
    SELECT c.area_id, c.key, c.year, c.rate / nullif(p.peak, 0) AS value FROM chosen c JOIN peaks p USING (area_id, key)
)
SELECT area_id, key, year, value, false AS is_mean FROM scaled
UNION ALL
SELECT NULL::BIGINT, 'averages', y.year::INTEGER, avg(s.value), true
FROM range(1988, 1998) y(year) LEFT JOIN scaled s ON s.year = y.year GROUP BY y.year
