WITH
c_cells AS (SELECT DISTINCT area_id, key, year FROM typed_cases),
s_cells AS (SELECT DISTINCT area_id, key, year FROM typed_suspects)
SELECT CASE WHEN s.area_id IS NULL THEN 'cases' ELSE 'suspects' END AS only_in,
       coalesce(c.area_id, s.area_id) AS area_id, coalesce(c.key, s.key) AS key, coalesce(c.year, s.year) AS year
FROM c_cells c FULL OUTER JOIN s_cells s ON c.area_id = s.area_id AND c.key = s.key AND c.year = s.year
WHERE c.area_id IS NULL OR s.area_id IS NULL
