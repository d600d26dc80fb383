SELECT a.level, c.year, avg(c.value) AS mean_value, count(*) AS n_series
FROM curves c LEFT JOIN areas a USING (area_id) GROUP BY a.level, c.year
