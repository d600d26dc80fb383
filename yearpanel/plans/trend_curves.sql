SELECT area_id, key, year, value, is_mean FROM trend
