SELECT DISTINCT ON (dedupe_key) dedupe_key, item_id, price, title, url, discount_percent, execution_id
FROM staged_offers ANTI JOIN price_history USING (dedupe_key)
ORDER BY landed_at, run_ts, execution_id, line_no
