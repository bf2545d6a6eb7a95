WITH merged AS (
    SELECT DISTINCT ON (item_id) * FROM {{merge_history}}
    ORDER BY last_seen_at DESC, collected_at DESC, dedupe_key
)
SELECT item_id,
       CASE WHEN o.price IS NULL THEN 'new_item' WHEN n.price < o.price THEN 'cheaper'
            WHEN n.price > o.price THEN 'dearer' ELSE 'same_price' END AS change,
       o.dedupe_key AS old_key, n.dedupe_key AS new_key, o.price AS old_price, n.price AS new_price, n.last_seen_at
FROM merged n LEFT JOIN {{current_promotions}} o USING (item_id)
WHERE o.dedupe_key IS DISTINCT FROM n.dedupe_key
