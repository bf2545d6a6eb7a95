WITH latest AS (
    SELECT DISTINCT ON (dedupe_key) * FROM staged_offers
    ORDER BY run_ts DESC, execution_id DESC, collected_at DESC, line_no
), compared AS (
    SELECT dedupe_key,
           unnest(['original_price', 'seller', 'category', 'title']) AS column_name,
           unnest([h.original_price::VARCHAR, h.seller, h.category, h.title]) AS stored_value,
           unnest([s.original_price::VARCHAR, s.seller, s.category, s.title]) AS latest_value,
           run_ts AS seen_at
    FROM price_history h JOIN latest s USING (dedupe_key)
    WHERE run_ts > last_seen_at
)
SELECT * FROM compared WHERE stored_value IS DISTINCT FROM latest_value
