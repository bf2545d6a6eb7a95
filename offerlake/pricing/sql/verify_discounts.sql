WITH past AS (
    SELECT item_id, collected_at, min(price) OVER fortnight AS prior_low, max(price) OVER fortnight AS prior_high
    FROM {{observations}}
    WINDOW fortnight AS (PARTITION BY item_id ORDER BY epoch_us(collected_at)
                         RANGE BETWEEN 336 * 3600000000 PRECEDING AND 1 PRECEDING)
)
SELECT DISTINCT execution_id, source_index, page, card_index, item_id, price, original_price, prior_low, prior_high,
       prior_high >= original_price AS original_was_asked, price < prior_low AS beats_prior_low,
       (prior_low - price) / nullif(prior_low, 0) * 100 AS real_discount_percent
FROM offer_sightings JOIN past USING (item_id, collected_at)
WHERE original_price > price
