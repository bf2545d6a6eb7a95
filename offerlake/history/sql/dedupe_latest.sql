SELECT DISTINCT ON (execution_id, dedupe_key) execution_id, line_no, run_ts,
       marketplace, item_id, url, title, price, original_price, discount_percent, seller, image_url,
       source, currency, category, category_name, promotion_type, dedupe_key, collected_at
FROM staged_offers
ORDER BY collected_at DESC, line_no
