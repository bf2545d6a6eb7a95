WITH badged AS (
    SELECT *, lag(collected_at) OVER (PARTITION BY item_id, promotion_type ORDER BY collected_at) AS previous_at
    FROM (SELECT DISTINCT * FROM offer_sightings)
    WHERE promotion_type IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (collected_at > previous_at + INTERVAL 12 HOURS)
                  OVER (PARTITION BY item_id, promotion_type ORDER BY collected_at) AS session_no
    FROM badged
)
SELECT item_id, promotion_type, min(collected_at) AS started_at, max(collected_at) AS last_seen_at,
       count(*) AS sightings, min(price) AS lowest_price
FROM numbered
GROUP BY item_id, promotion_type, session_no
