SELECT c.area_id, c.key, min(c.year) FILTER (WHERE c.suspects = k.peak) AS peak_year, k.peak AS peak_suspects
FROM trend_clipped c JOIN trend_kept k USING (area_id, key) GROUP BY c.area_id, c.key, k.peak
