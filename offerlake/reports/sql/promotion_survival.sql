WITH ages AS (
    SELECT coalesce(promotion_type, 'COMUM') AS badge,
           greatest((epoch_us(last_seen_at) - epoch_us(inserted_at)) // 86400000000, 0)::INT AS age_days,
           sum(count(*)) OVER (PARTITION BY badge ORDER BY age_days DESC)::BIGINT AS at_risk,
           count(*) FILTER (last_seen_at < TIMESTAMPTZ '2025-02-22 00:00:00+00') AS ended,
           count(*) - ended AS censored
    FROM price_history
    GROUP BY badge, age_days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY badge ORDER BY age_days) AS survival
FROM ages
