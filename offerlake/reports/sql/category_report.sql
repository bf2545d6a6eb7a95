SELECT category_name, count(*) AS promotions, count(DISTINCT item_id) AS items,
       (sum(round(discount_percent * 100)::BIGINT) + 5 * count(discount_percent))
           // nullif(10 * count(discount_percent), 0) / 10 AS mean_discount,
       round(max(discount_percent)::DECIMAL(5, 2), 1)::DOUBLE AS max_discount
FROM price_history
GROUP BY category_name
ORDER BY promotions DESC
