WITH candidates AS (
    SELECT *, true AS is_stored FROM price_history
    UNION ALL BY NAME
    SELECT *, run_ts AS inserted_at, run_ts AS last_seen_at, false AS is_stored FROM {{dedupe_latest}}
), earliest AS (
    SELECT DISTINCT ON (dedupe_key) * EXCLUDE (promotion_type, last_seen_at) FROM candidates
    ORDER BY inserted_at, is_stored DESC, execution_id
), latest AS (
    SELECT DISTINCT ON (dedupe_key) dedupe_key, promotion_type, last_seen_at FROM candidates
    ORDER BY last_seen_at DESC, is_stored DESC, execution_id DESC
)
SELECT marketplace, item_id, url, title, price, original_price, discount_percent, seller, image_url,
       source, currency, category, category_name, promotion_type, dedupe_key, execution_id, collected_at,
       inserted_at, last_seen_at
FROM earliest JOIN latest USING (dedupe_key)
