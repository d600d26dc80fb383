SELECT key, label, min(year) AS first_year, max(year) AS last_year, count(*) AS n_rows
FROM typed_cases WHERE label IS NOT NULL GROUP BY key, label
