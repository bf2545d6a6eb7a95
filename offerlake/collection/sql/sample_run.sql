SELECT *, row_number() OVER (PARTITION BY execution_id ORDER BY source_index, page, card_index)::INT AS sample_no
FROM {{run_promotions}}
QUALIFY sample_no <= 5
