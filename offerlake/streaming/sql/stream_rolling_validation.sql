WITH windowed AS (
    SELECT *, to_timestamp((epoch_us(collected_at) // 3600000000 - unnest(range(24))) * 3600) AS window_start
    FROM (SELECT DISTINCT * FROM staged_offers)
)
SELECT window_start, window_start + INTERVAL 24 HOURS AS window_end, count(*) AS row_count,
       count(DISTINCT execution_id) AS runs, count(*) FILTER (discount_percent > 0) AS discounted,
       discounted = row_count AS passed,
       (sum(round(discount_percent * 100)::BIGINT) + 5 * count(discount_percent))
           // nullif(10 * count(discount_percent), 0) / 10 AS mean_discount
FROM windowed
GROUP BY window_start
