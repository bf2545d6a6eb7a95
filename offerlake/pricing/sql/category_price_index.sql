WITH prices AS (
    SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY day) AS day_no FROM {{daily_prices}}
), links AS (
    SELECT t.category, t.day, count(*) AS items, count(y.price) AS matched,
           coalesce(geomean(t.price / y.price), 1) AS link
    FROM prices t
    LEFT JOIN prices y ON y.category = t.category AND y.item_id = t.item_id AND y.day_no = t.day_no - 1
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY category ORDER BY day) AS price_index
FROM links
