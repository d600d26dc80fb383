WITH spans AS (
  SELECT area_id, min(year) AS panel_first, max(year) AS panel_last, count(DISTINCT key) AS n_series
  FROM panel GROUP BY area_id
)
SELECT a.area_id, a.first_year, a.last_year, s.panel_first, s.panel_last, coalesce(s.n_series, 0) AS n_series,
       coalesce(s.panel_first = a.first_year AND s.panel_last = coalesce(a.last_year, 2021), false) AS matches
FROM areas a LEFT JOIN spans s USING (area_id)
