WITH quotes AS (
    SELECT item_id, seller, collected_at, min(price) AS price FROM offer_sightings WHERE seller IS NOT NULL GROUP BY ALL
)
SELECT DISTINCT ON (q.item_id, q.seller, q.collected_at)
       q.*, r.price AS rival_price, r.seller AS rival_seller, coalesce(r.price < q.price, false) AS undercut
FROM quotes q
LEFT JOIN quotes r ON r.item_id = q.item_id AND r.seller <> q.seller
                  AND r.collected_at BETWEEN q.collected_at - INTERVAL 24 HOURS AND q.collected_at
ORDER BY r.price, r.seller
