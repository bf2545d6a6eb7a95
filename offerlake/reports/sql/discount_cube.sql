WITH labelled AS (
    SELECT *, coalesce(promotion_type, 'COMUM') AS badge, timezone('America/Sao_Paulo', collected_at)::DATE AS day
    FROM price_history
)
SELECT grouping(category_name, badge, day)::INT AS level, category_name, badge, day,
       count(*) AS promotions, count(DISTINCT item_id) AS items,
       (sum(round(discount_percent * 100)::BIGINT) + 5 * count(discount_percent))
           // nullif(10 * count(discount_percent), 0) / 10 AS mean_discount
FROM labelled
GROUP BY CUBE (category_name, badge, day)
HAVING promotions > 0
