WITH spans AS (
  SELECT area_id, key, min(year) AS lo, max(year) AS hi FROM panel GROUP BY area_id, key
),
candidates AS (
  SELECT area_id, key, unnest(generate_series(lo + 1, hi - 1))::INTEGER AS year FROM spans WHERE hi - lo > 1
)
SELECT c.area_id, c.key, c.year FROM candidates c
ANTI JOIN panel p ON p.area_id = c.area_id AND p.key = c.key AND p.year = c.year
