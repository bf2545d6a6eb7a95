SELECT item_id, collected_at, min(price) AS price
FROM offer_sightings
GROUP BY ALL
