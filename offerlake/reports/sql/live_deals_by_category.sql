SELECT category_name,
       row_number() OVER (PARTITION BY category_name ORDER BY discount_percent DESC, item_id)::INT AS position,
       item_id, title, url, price, discount_percent, original_price - price AS saving,
       NOT EXISTS (FROM price_history h WHERE h.item_id = c.item_id AND h.price < c.price) AS lowest_ever
FROM {{current_promotions}} c
WHERE discount_percent > 0 AND last_seen_at >= TIMESTAMPTZ '2025-02-26 00:00:00+00'
QUALIFY position <= 10
