WITH shares AS (
    SELECT category_name, trim(regexp_replace(lower(nfc_normalize(seller)), '[\pZ\t-\r\x85]+', ' ', 'g')) AS name,
           count(*) AS held, held / sum(held) OVER (PARTITION BY category_name) AS share
    FROM {{current_promotions}}
    WHERE name <> ''
    GROUP BY category_name, name
)
SELECT category_name, sum(held)::BIGINT AS offers, count(*) AS sellers,
       first(name ORDER BY held DESC, name) AS top_seller, max(share) AS top_share,
       sum(share * share) AS concentration
FROM shares
GROUP BY category_name
