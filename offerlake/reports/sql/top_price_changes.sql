WITH spreads AS (
    SELECT item_id, title, category_name, min_price, max_price, price AS current_price,
           ((max_price - min_price) * 200000::HUGEINT + max_price * 100::HUGEINT)::HUGEINT
               // (max_price * 200::HUGEINT)::HUGEINT / 10 AS spread_percent
    FROM {{price_ranges}} JOIN {{current_promotions}} USING (item_id)
)
SELECT row_number() OVER (ORDER BY spread_percent DESC, item_id)::INT AS position, *
FROM spreads
QUALIFY position <= 10
