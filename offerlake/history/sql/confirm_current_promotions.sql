SELECT DISTINCT ON (c.item_id) c.item_id, c.price, c.last_seen_at,
       s.collected_at AS sighted_at, s.price AS sighted_price,
       CASE WHEN s.price IS NULL THEN 'unseen'
            WHEN s.original_price IS NULL OR s.original_price <= s.price THEN 'ended'
            WHEN s.price <> c.price THEN 'repriced' ELSE 'confirmed' END AS verdict
FROM {{current_promotions}} c
LEFT JOIN offer_sightings s ON s.item_id = c.item_id AND s.collected_at > c.last_seen_at
ORDER BY s.collected_at DESC, s.price, s.original_price DESC NULLS LAST
