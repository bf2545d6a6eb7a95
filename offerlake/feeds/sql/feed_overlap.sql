WITH members AS (
    SELECT source, item_id, count(*) OVER (PARTITION BY source) AS items FROM offer_sightings GROUP BY source, item_id
)
SELECT a.source AS source_a, b.source AS source_b, a.items AS items_a, b.items AS items_b,
       count(*) AS shared_items, count(*) / (a.items + b.items - count(*)) AS overlap
FROM members a JOIN members b ON a.item_id = b.item_id AND a.source < b.source
GROUP BY a.source, b.source, a.items, b.items
HAVING 20 * shared_items >= items_a + items_b - shared_items
