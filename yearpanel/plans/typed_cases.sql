SELECT area_id, key, label, year, cases, attempts, clearance_rate, released_at FROM typed_cases
