WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY execution_id, marketplace, item_id, price ORDER BY source_index, page) AS nth
    FROM (SELECT DISTINCT * FROM offer_sightings)
)
SELECT execution_id, source_index, page, count(*) AS found, count(*) FILTER (nth = 1) AS "new"
FROM ranked
GROUP BY ALL
