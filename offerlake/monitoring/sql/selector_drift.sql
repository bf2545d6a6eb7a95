WITH texts AS (
    SELECT timezone('UTC', collected_at)::DATE AS day,
           unnest(['title', 'url', 'price_fraction', 'previous_fraction', 'seller']) AS field,
           unnest([title, url, price_fraction, previous_fraction, seller]) AS content
    FROM (SELECT DISTINCT * FROM offer_cards)
), days AS (
    SELECT day, field, count(*) AS cards, count(*) FILTER (regexp_matches(content, '[^\pZ\t-\r\x85]')) AS filled
    FROM texts GROUP BY ALL
)
SELECT d.*, d.filled / d.cards AS fill_rate, sum(b.filled) / sum(b.cards) AS baseline,
       coalesce(2 * d.filled * sum(b.cards) < sum(b.filled) * d.cards, false) AS alert
FROM days d LEFT JOIN days b ON b.field = d.field AND b.day BETWEEN d.day - 7 AND d.day - 1
GROUP BY d.day, d.field, d.cards, d.filled
