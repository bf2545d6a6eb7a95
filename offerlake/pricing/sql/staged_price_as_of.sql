SELECT DISTINCT ON (execution_id, line_no) execution_id, line_no, s.item_id, s.collected_at, s.price,
       o.collected_at AS observed_at, o.price AS observed_price, s.price - o.price AS difference
FROM staged_offers s
LEFT JOIN {{observations}} o
       ON o.item_id = s.item_id AND o.collected_at BETWEEN s.collected_at - INTERVAL 72 HOURS AND s.collected_at
ORDER BY o.collected_at DESC
