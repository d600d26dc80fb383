SELECT DISTINCT area_id, key FROM typed_cases
INTERSECT
SELECT DISTINCT area_id, key FROM typed_suspects
