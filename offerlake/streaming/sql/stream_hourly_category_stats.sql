SELECT category, to_timestamp(epoch_us(collected_at) // 3600000000 * 3600) AS hour_start, count(*) AS sightings,
       count(*) FILTER (original_price > price) AS promotions, count(promotion_type) AS badged,
       min(price) AS lowest_price,
       avg((original_price - price) / original_price * 100) FILTER (original_price > price) AS mean_discount
FROM (SELECT DISTINCT * FROM offer_sightings)
GROUP BY ALL
