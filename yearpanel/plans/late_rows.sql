WITH firsts AS (
  SELECT 'cases' AS source, area_id, key, year, min(released_at) AS first_release FROM typed_cases GROUP BY ALL
  UNION ALL
  SELECT 'suspects' AS source, area_id, key, year, min(released_at) AS first_release FROM typed_suspects GROUP BY ALL
)
SELECT source, area_id, key, year, first_release,
       datediff('day', make_date(year + 2, 1, 1), CAST(first_release AS DATE))::INTEGER AS delay_days
FROM firsts
WHERE first_release >= make_timestamp(year + 2, 1, 1, 0, 0, 0)
