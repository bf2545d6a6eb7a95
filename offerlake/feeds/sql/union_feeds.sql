WITH feeds AS (
    SELECT 0 AS feed_index, * FROM offer_sightings
    UNION ALL BY NAME SELECT 1 AS feed_index, * FROM staged_offers
    UNION ALL BY NAME SELECT 2 AS feed_index, * FROM price_history
)
SELECT feed_index,
       marketplace, item_id, url, title, price, original_price, discount_percent, seller, image_url,
       source, currency, category, category_name, promotion_type, dedupe_key, execution_id, collected_at,
       run_ts, feed_index > min(feed_index) OVER (PARTITION BY marketplace, item_id, price) AS shadowed
FROM feeds
