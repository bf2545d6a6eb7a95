SELECT timezone('America/Sao_Paulo', TIMESTAMPTZ '2025-03-01 00:00:00+00') AS queried_at,
       count(*) AS row_count, count(DISTINCT item_id) AS items, count(DISTINCT execution_id) AS runs,
       count(DISTINCT source) AS sources, count(*) FILTER (discount_percent > 0) AS discounted,
       (sum(round(discount_percent * 100)::BIGINT) + 5 * count(discount_percent))
           // nullif(10 * count(discount_percent), 0) / 10 AS mean_discount,
       timezone('America/Sao_Paulo', min(collected_at)) AS first_collected,
       timezone('America/Sao_Paulo', max(collected_at)) AS last_collected,
       discounted = row_count AS passed
FROM price_history
WHERE collected_at >= TIMESTAMPTZ '2025-02-28 00:00:00+00'
