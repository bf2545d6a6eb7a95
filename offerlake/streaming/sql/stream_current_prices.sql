SELECT DISTINCT ON (item_id) item_id, price, original_price, seller, promotion_type,
       coalesce(original_price > price, false) AS on_promotion, min(collected_at) OVER item AS first_seen_at,
       collected_at AS last_seen_at, min(price) OVER item AS lowest_price
FROM offer_sightings
WINDOW item AS (PARTITION BY item_id)
ORDER BY collected_at DESC, price, execution_id, source_index, page, card_index
