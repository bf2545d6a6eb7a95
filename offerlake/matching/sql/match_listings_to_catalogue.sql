WITH words AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS size, starts_with(item_id, 'MLB-') AS is_listing
    FROM (SELECT DISTINCT item_id, price, lower(unnest(regexp_extract_all(title, '[\pL\pN]+'))) AS word
          FROM {{current_promotions}})
)
SELECT l.item_id AS listing_id, c.item_id AS catalogue_id, count(*) / (l.size + c.size - count(*)) AS similarity,
       l.price - c.price AS price_gap
FROM words l JOIN words c USING (word)
WHERE l.is_listing AND NOT c.is_listing
GROUP BY l.item_id, c.item_id, l.size, c.size, l.price, c.price
HAVING 10 * count(*) >= 7 * (l.size + c.size - count(*))
