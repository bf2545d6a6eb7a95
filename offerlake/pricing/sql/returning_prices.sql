WITH marked AS (
    SELECT *, lag(price) OVER (PARTITION BY item_id ORDER BY collected_at) AS previous_price,
           lag(collected_at) OVER (PARTITION BY item_id, price ORDER BY collected_at) AS left_at
    FROM {{observations}}
)
SELECT item_id, price, count(*) AS "returns", max(collected_at) AS last_return_at,
       max((epoch_us(collected_at) - epoch_us(left_at)) // 3600000000) AS longest_absence_hours
FROM marked
WHERE price <> previous_price AND left_at IS NOT NULL
GROUP BY ALL
