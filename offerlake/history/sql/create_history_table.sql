SELECT marketplace, item_id, url, title, price, original_price, discount_percent, seller, image_url,
       source, currency, category, category_name, promotion_type, dedupe_key, execution_id, collected_at,
       inserted_at, last_seen_at, timezone('UTC', collected_at)::DATE AS collected_date
FROM price_history
