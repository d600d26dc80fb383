WITH
c AS (SELECT DISTINCT * FROM typed_cases),
s AS (SELECT DISTINCT * FROM typed_suspects),
cr AS (SELECT area_id, key, year, released_at,
         lag(released_at) OVER w AS previous_released_at, lag(cases) OVER w AS total_before, cases AS total_after,
         row_number() OVER w AS pos
       FROM c WINDOW w AS (PARTITION BY area_id, key, year ORDER BY released_at, cases)),
sr AS (SELECT area_id, key, year, released_at,
         lag(released_at) OVER w AS previous_released_at, lag(suspects) OVER w AS total_before, suspects AS total_after,
         row_number() OVER w AS pos
       FROM s WINDOW w AS (PARTITION BY area_id, key, year ORDER BY released_at, suspects))
SELECT 'cases' AS source, area_id, key, year, released_at, previous_released_at, total_before, total_after FROM cr WHERE pos > 1
UNION ALL
SELECT 'suspects' AS source, area_id, key, year, released_at, previous_released_at, total_before, total_after FROM sr WHERE pos > 1
