SELECT category, item_id, timezone('UTC', collected_at)::DATE AS day, min(price) AS price
FROM offer_sightings
WHERE price > 0
GROUP BY ALL
