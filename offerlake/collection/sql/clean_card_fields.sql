WITH stripped AS (
    SELECT DISTINCT execution_id, source_index, page, card_index, url,
           coalesce(nullif(image_data_src, ''), image_src) AS picture,
           nullif(regexp_replace(COLUMNS(['title', 'seller', 'highlight', 'countdown']),
                                 '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '')
    FROM offer_cards
)
SELECT execution_id, source_index, page, card_index,
       coalesce(nullif(regexp_extract(url, '/p/(MLB[0-9]+)', 1), ''),
                nullif(regexp_extract(url, 'MLB-[0-9]{6,}'), '')) AS item_id,
       title,
       regexp_replace(seller, '^[Pp][Oo][Rr] [\pZ\t-\r\x85]*', '') AS seller,
       CASE WHEN picture <> '' AND NOT starts_with(picture, 'data:') THEN picture END AS image_url,
       regexp_replace(CASE WHEN contains(upper(highlight), 'OFERTA') THEN upper(highlight)
                           WHEN contains(upper(countdown), 'OFERTA') THEN upper(countdown) END,
                      '[\pZ\t-\r\x85]+', ' ', 'g') AS promotion_type
FROM stripped
