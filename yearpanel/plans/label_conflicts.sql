WITH d AS (SELECT DISTINCT key, year, label FROM typed_cases WHERE label IS NOT NULL)
SELECT key, year, count(*)::INTEGER AS n_labels,
       count(DISTINCT nfc_normalize(lower(regexp_replace(trim(label), '\s+', ' ', 'g'))))::INTEGER AS n_labels_folded
FROM d GROUP BY key, year HAVING count(*) >= 2
