WITH RECURSIVE traits AS (
    SELECT item_id, 'title' AS kind, trim(regexp_replace(lower(title), '[\pZ\t-\r\x85]+', ' ', 'g')) AS trait
    FROM price_history
    UNION SELECT item_id, 'picture', image_url FROM price_history
), links AS (
    SELECT DISTINCT a.item_id AS here, b.item_id AS there FROM traits a JOIN traits b USING (kind, trait)
    WHERE trait <> ''
), reachable AS (
    SELECT item_id, item_id AS here FROM price_history
    UNION SELECT item_id, there FROM reachable JOIN links USING (here)
), items AS (
    SELECT item_id, min(here) AS group_id, min(price) AS price
    FROM reachable JOIN price_history USING (item_id) GROUP BY item_id
)
SELECT item_id, group_id, count(*) OVER product AS group_size, min(price) OVER product AS group_lowest_price
FROM items
WINDOW product AS (PARTITION BY group_id)
