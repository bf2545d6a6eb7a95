SELECT marketplace, item_id, url, title, price, original_price, discount_percent, seller, image_url,
       source, currency, category, category_name, promotion_type, dedupe_key, execution_id, collected_at,
       inserted_at, last_seen_at
FROM price_history
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY last_seen_at DESC, collected_at DESC, dedupe_key) = 1
