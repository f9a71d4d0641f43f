SELECT DISTINCT *
FROM trades
WHERE ticker IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price > 0
