SELECT *
FROM {{dedupe_first_seen}}
WHERE original_price > price
