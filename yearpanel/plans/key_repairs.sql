SELECT DISTINCT key AS raw_key, p_key AS repaired, p_key IS NOT NULL AS valid FROM suspects_checked
