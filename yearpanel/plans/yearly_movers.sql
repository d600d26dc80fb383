WITH sums AS (
    SELECT a.level, n.year, n.key, sum(b.cases)::bigint AS cases_before, sum(n.cases)::bigint AS cases_now
    FROM panel n
    JOIN panel b ON n.area_id = b.area_id AND n.key = b.key AND b.year = n.year::bigint - 1
    LEFT JOIN areas a ON a.area_id = n.area_id
    WHERE n.key NOT LIKE '%*%' AND n.key <> '------'
    GROUP BY a.level, n.year, n.key
), ranked AS (
    SELECT *, cases_now - cases_before AS rise, rank() OVER (PARTITION BY level, year ORDER BY cases_now - cases_before DESC) AS rank FROM sums
), labels AS (
    SELECT key, label FROM typed_cases
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY year DESC, label DESC NULLS LAST) = 1
)
SELECT r.level, r.year, r.rank, r.key, l.label, r.cases_before, r.cases_now, r.rise
FROM ranked r LEFT JOIN labels l ON l.key = r.key WHERE r.rank <= 10 AND r.rise > 0
