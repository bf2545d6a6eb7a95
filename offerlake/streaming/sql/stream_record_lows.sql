WITH floors AS (SELECT item_id, min(price) AS recorded_low FROM price_history GROUP BY item_id)
SELECT item_id, collected_at, price, least(recorded_low, min(price) OVER earlier) AS previous_low,
       previous_low - price AS saving
FROM {{observations}} LEFT JOIN floors USING (item_id)
WINDOW earlier AS (PARTITION BY item_id ORDER BY collected_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY price < previous_low
