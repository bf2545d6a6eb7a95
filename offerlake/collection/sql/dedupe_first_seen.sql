SELECT execution_id, source_index, page, card_index, run_ts, marketplace, item_id, url, title, price,
       original_price,
       CASE WHEN original_price > price
            THEN printf('%.2f', ((original_price - price) * 10000::HUGEINT)::DOUBLE
                                / (original_price * 100::HUGEINT)::DOUBLE)::DOUBLE
       END AS discount_percent,
       seller, image_url, source, currency, category, category_name, promotion_type,
       marketplace || '_' || item_id || '_' || price AS dedupe_key, collected_at
FROM (SELECT DISTINCT * FROM offer_sightings)
QUALIFY (source_index, page) = min((source_index, page)) OVER (PARTITION BY execution_id, dedupe_key)
