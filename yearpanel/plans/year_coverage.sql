SELECT year, count(DISTINCT (area_id, key)) AS n_series, count(DISTINCT area_id) AS n_areas,
       count(DISTINCT (area_id, key)) FILTER (WHERE contains(key, '*')) AS n_wildcard
FROM panel GROUP BY year
