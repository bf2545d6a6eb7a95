WITH shown AS (
    SELECT source, collected_at, item_id, min(price) AS price FROM offer_sightings GROUP BY ALL
), visits AS (
    SELECT source, collected_at, lag(collected_at) OVER earlier AS previous_at,
           lag(count(*), 1, 0) OVER earlier AS previous_items
    FROM shown
    GROUP BY source, collected_at
    WINDOW earlier AS (PARTITION BY source ORDER BY collected_at)
)
SELECT v.source, v.collected_at, previous_at, count(*) AS items, count(*) - count(p.price) AS entered,
       previous_items - count(p.price) AS departed, count(*) FILTER (s.price < p.price) AS cheaper,
       count(*) FILTER (s.price > p.price) AS dearer, count(*) FILTER (s.price = p.price) AS unchanged
FROM visits v
JOIN shown s ON s.source = v.source AND s.collected_at = v.collected_at
LEFT JOIN shown p ON p.source = v.source AND p.collected_at = previous_at AND p.item_id = s.item_id
GROUP BY v.source, v.collected_at, previous_at, previous_items
