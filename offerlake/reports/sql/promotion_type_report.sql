SELECT coalesce(promotion_type, 'COMUM') AS badge, count(*) AS promotions,
       (sum(round(discount_percent * 100)::BIGINT) + 5 * count(discount_percent))
           // nullif(10 * count(discount_percent), 0) / 10 AS mean_discount
FROM price_history
GROUP BY badge
ORDER BY promotions DESC
