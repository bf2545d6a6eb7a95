SELECT category, max_pages,
       count(DISTINCT (execution_id, source_index, page)) FILTER (page <= max_pages) AS pages,
       count(DISTINCT (item_id, price)) FILTER (page <= max_pages AND original_price > price) AS promotions,
       promotions / nullif(count(DISTINCT (item_id, price)) FILTER (original_price > price), 0) AS coverage
FROM (SELECT *, unnest(generate_series(1, 10))::INT AS max_pages FROM offer_sightings)
GROUP BY category, max_pages
