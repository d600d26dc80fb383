SELECT area_id, key, regr_slope(value, year::DOUBLE) AS slope, count(value)::INTEGER AS n_points
FROM curves GROUP BY area_id, key
