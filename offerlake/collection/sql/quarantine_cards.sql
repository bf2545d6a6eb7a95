SELECT DISTINCT execution_id, source_index, page, card_index,
       CASE WHEN NOT regexp_matches(coalesce(title, ''), '[^\pZ\t-\r\x85]') THEN 'no_title'
            WHEN coalesce(url, '') = '' THEN 'no_url'
            WHEN NOT regexp_matches(url, '/p/MLB[0-9]|MLB-[0-9]{6}') THEN 'no_item_id'
            WHEN NOT regexp_full_match(regexp_replace(coalesce(price_fraction, ''), '[^0-9]', '', 'g'),
                                       '0*[0-9]{1,16}') THEN 'no_price'
       END AS reason,
       source, title, url, price_fraction
FROM offer_cards
WHERE reason IS NOT NULL
