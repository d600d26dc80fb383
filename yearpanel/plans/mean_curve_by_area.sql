SELECT area_id, year, avg(value) AS mean_value, count(*) AS n_series, count(value) AS n_defined
FROM curves GROUP BY area_id, year
