SELECT row_number() OVER (ORDER BY discount_percent DESC, item_id)::INT AS position, item_id, title,
       category_name, original_price, price, discount_percent, coalesce(promotion_type, 'COMUM') AS badge
FROM {{current_promotions}}
WHERE discount_percent IS NOT NULL
QUALIFY position <= 10
