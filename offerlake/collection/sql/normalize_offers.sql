WITH cards AS (
    SELECT DISTINCT execution_id, source_index, page, card_index, run_ts, url, source, collected_at,
           nullif(regexp_extract(source, '[?&]category=(MLB[0-9]+)', 1), '') AS feed
    FROM offer_cards
)
SELECT execution_id, source_index, page, card_index, run_ts, 'mercado_livre' AS marketplace, item_id, url,
       title, price, original_price, discount_percent, seller, image_url, source, 'BRL' AS currency,
       coalesce(feed, 'GERAL') AS category,
       coalesce(names.category_name, feed, 'Ofertas (geral)') AS category_name,
       promotion_type, 'mercado_livre_' || item_id || '_' || price AS dedupe_key, collected_at
FROM cards
JOIN {{parse_card_prices}} prices USING (execution_id, source_index, page, card_index)
JOIN {{clean_card_fields}} fields USING (execution_id, source_index, page, card_index)
LEFT JOIN feed_categories names ON names.category = feed
WHERE title IS NOT NULL AND item_id IS NOT NULL AND price IS NOT NULL
