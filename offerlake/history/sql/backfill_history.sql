WITH runs AS (
    SELECT DISTINCT ON (execution_id, dedupe_key) * FROM {{run_promotions}}
    ORDER BY collected_at DESC, card_index
), earliest AS (
    SELECT DISTINCT ON (dedupe_key) * EXCLUDE (promotion_type), run_ts AS inserted_at FROM runs
    ORDER BY run_ts, execution_id
), latest AS (
    SELECT DISTINCT ON (dedupe_key) dedupe_key, promotion_type, run_ts AS last_seen_at FROM runs
    ORDER BY run_ts DESC, execution_id DESC
)
SELECT marketplace, item_id, url, title, price, original_price, discount_percent, seller, image_url,
       source, currency, category, category_name, promotion_type, dedupe_key, execution_id, collected_at,
       inserted_at, last_seen_at
FROM earliest JOIN latest USING (dedupe_key)
