WITH bars AS (
    SELECT item_id, timezone('America/Sao_Paulo', collected_at)::DATE AS seen, count(*) AS n,
           arg_min(price, collected_at) AS opening, max(price) AS high, min(price) AS low,
           arg_max(price, collected_at) AS closing
    FROM {{observations}}
    GROUP BY ALL
), calendar AS (
    SELECT item_id, unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS day
    FROM bars GROUP BY item_id
)
SELECT c.item_id, day, if(day = seen, n, 0) AS observations, if(day = seen, opening, closing) AS open_price,
       if(day = seen, high, closing) AS high_price, if(day = seen, low, closing) AS low_price,
       closing AS close_price, (day - seen)::INT AS days_since_seen
FROM calendar c ASOF JOIN bars b ON c.item_id = b.item_id AND day >= seen
