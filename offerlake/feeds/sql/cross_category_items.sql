WITH shown AS (
    SELECT item_id, category, count(DISTINCT (execution_id, source_index)) AS n
    FROM offer_sightings
    WHERE category <> 'GERAL'
    GROUP BY ALL
)
SELECT item_id, count(*) AS categories, sum(n)::BIGINT AS visits,
       first(category ORDER BY n DESC, category) AS main_category, max(n) / sum(n) AS main_share
FROM shown
GROUP BY item_id
HAVING categories > 1
