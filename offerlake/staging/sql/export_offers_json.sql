SELECT marketplace, item_id, url, title, price, original_price, discount_percent, seller, image_url,
       source, currency, category, category_name, promotion_type, dedupe_key, execution_id, collected_at,
       17 AS field_count, '"' || price || '"' AS price_json
FROM (SELECT DISTINCT * FROM staged_offers)
