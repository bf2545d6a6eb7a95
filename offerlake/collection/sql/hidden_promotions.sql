WITH placed AS (
    SELECT *, first_value(source_index) OVER met AS hiding_source_index, first_value(page) OVER met AS hiding_page
    FROM offer_sightings
    WINDOW met AS (PARTITION BY execution_id, marketplace, item_id, price ORDER BY source_index, page)
)
SELECT execution_id, marketplace || '_' || item_id || '_' || price AS dedupe_key, item_id, price,
       source_index, page, card_index, original_price, hiding_source_index, hiding_page,
       printf('%.2f', ((original_price - price) * 10000::HUGEINT)::DOUBLE
                      / (original_price * 100::HUGEINT)::DOUBLE)::DOUBLE AS discount_percent
FROM placed
WHERE original_price > price
QUALIFY row_number() OVER (PARTITION BY execution_id, dedupe_key ORDER BY source_index, page, card_index) = 1
    AND (source_index <> hiding_source_index OR page <> hiding_page)
