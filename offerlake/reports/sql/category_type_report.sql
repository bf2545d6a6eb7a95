SELECT category_name, coalesce(promotion_type, 'COMUM') AS badge, count(*) AS promotions
FROM price_history
GROUP BY ALL
ORDER BY category_name, promotions DESC
