WITH figures AS (
    SELECT 'cases' AS measure, area_id, key, year, cases AS value FROM panel
    UNION ALL
    SELECT 'suspects', area_id, key, year, suspects FROM panel
), neighbours AS (
    SELECT f.measure, f.area_id, f.key, f.year, f.value, n.value AS other,
        median(n.value::double) OVER (PARTITION BY f.measure, f.area_id, f.key, f.year) AS expected,
        count(*) OVER (PARTITION BY f.measure, f.area_id, f.key, f.year) AS number
    FROM figures f JOIN figures n
        ON f.measure = n.measure AND f.area_id = n.area_id AND f.key = n.key
        AND abs(f.year::bigint - n.year) BETWEEN 1 AND 3
), judged AS (
    SELECT measure, area_id, key, year, value, expected, greatest(median(abs(other - expected)), 1.0) AS spread
    FROM neighbours WHERE number >= 3
    GROUP BY measure, area_id, key, year, value, expected
)
SELECT measure, area_id, key, year, value, expected, spread FROM judged WHERE abs(value - expected) > 8 * spread
