WITH spells AS {{price_spells}}
SELECT promo.item_id, promo.valid_from AS promoted_at, raised.valid_from AS raised_at,
       raised.previous_price AS base_price, raised.price AS raised_price, promo.price AS promo_price,
       max(s.original_price) AS claimed_original
FROM spells raised
JOIN spells promo ON promo.item_id = raised.item_id AND promo.spell_no = raised.spell_no + 1
JOIN offer_sightings s ON s.item_id = promo.item_id AND s.collected_at = promo.valid_from AND s.price = promo.price
WHERE raised.price::DECIMAL(30, 2) >= 1.1 * raised.previous_price::DECIMAL(30, 2)
  AND promo.price < raised.price AND promo.price >= raised.previous_price
  AND promo.valid_from <= raised.valid_from + INTERVAL 168 HOURS
  AND s.original_price > s.price
GROUP BY ALL
