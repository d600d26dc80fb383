WITH child AS (
  SELECT a.parent_area_id AS area_id, p.key, p.year, sum(p.cases::BIGINT)::BIGINT AS child_cases,
         sum(p.suspects::BIGINT)::BIGINT AS child_suspects, count(*) AS n_children
  FROM panel p JOIN areas a ON a.area_id = p.area_id
  WHERE a.parent_area_id IS NOT NULL
  GROUP BY ALL
)
SELECT p.area_id, p.key, p.year, p.cases AS state_cases, c.child_cases, p.suspects AS state_suspects,
       c.child_suspects, c.n_children
FROM panel p JOIN child c USING (area_id, key, year)
