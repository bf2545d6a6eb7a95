WITH checked AS (
    SELECT dedupe_key,
           unnest([
               CASE WHEN original_price IS NULL OR original_price <= price THEN 'not_promotion' END,
               CASE WHEN discount_percent = 0 THEN 'zero_discount' END,
               CASE WHEN original_price > price AND coalesce(
                   abs(discount_percent - (original_price - price) / original_price * 100) > 0.006, true
               ) THEN 'wrong_discount' END,
               CASE WHEN dedupe_key <> marketplace || '_' || item_id || '_' || price THEN 'wrong_key' END,
               CASE WHEN inserted_at < collected_at OR last_seen_at < inserted_at THEN 'time_order' END
           ]) AS rule,
           item_id, execution_id
    FROM price_history
)
SELECT * FROM checked WHERE rule IS NOT NULL
