SELECT item_id, count(DISTINCT price) AS distinct_prices, min(price) AS min_price, max(price) AS max_price
FROM price_history
GROUP BY item_id
HAVING distinct_prices > 1
