WITH compared AS (
    SELECT *, count(*) OVER item AS sightings, median(price::DECIMAL(30, 3)) OVER item AS middle
    FROM (SELECT DISTINCT * FROM offer_sightings)
    WINDOW item AS (PARTITION BY item_id)
)
SELECT execution_id, source_index, page, card_index, item_id, price, middle::DOUBLE AS median_price,
       CASE WHEN price > 5 * middle THEN 'high' WHEN 5 * price::DECIMAL(30, 3) < middle THEN 'low' END AS direction
FROM compared
WHERE sightings >= 5 AND direction IS NOT NULL
