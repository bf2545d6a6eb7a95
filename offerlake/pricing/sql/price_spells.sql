WITH marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY item_id ORDER BY collected_at) AS changed
    FROM {{observations}}
), numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY item_id ORDER BY collected_at)::BIGINT AS spell_no FROM marked
)
SELECT item_id, spell_no, price, min(collected_at) AS valid_from, lead(min(collected_at)) OVER spells AS valid_to,
       max(collected_at) AS last_seen_at, count(*) AS observations, lag(price) OVER spells AS previous_price,
       (price - previous_price) / nullif(previous_price, 0) * 100 AS change_percent
FROM numbered
GROUP BY item_id, spell_no, price
WINDOW spells AS (PARTITION BY item_id ORDER BY spell_no)
