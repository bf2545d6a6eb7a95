SELECT row_number() OVER (ORDER BY count(*) DESC, seller)::INT AS position, seller, count(*) AS promotions,
       (sum(round(discount_percent * 100)::BIGINT) + 5 * count(discount_percent))
           // nullif(10 * count(discount_percent), 0) / 10 AS mean_discount
FROM {{current_promotions}}
WHERE seller IS NOT NULL
GROUP BY seller
QUALIFY position <= 10
