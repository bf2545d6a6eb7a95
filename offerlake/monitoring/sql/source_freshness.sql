WITH visits AS (
    SELECT source, logged_at, epoch_us(logged_at) // 3600000000 AS hour, message = 'page read' AS was_read,
           hour - lag(hour) OVER (PARTITION BY source, was_read ORDER BY logged_at) AS step
    FROM {{log_entries}}
    WHERE source IS NOT NULL AND logged_at <= TIMESTAMPTZ '2025-03-01 00:00:00+00'
)
SELECT source, count(DISTINCT hour) AS hours_tried, count(DISTINCT hour) FILTER (was_read) AS hours_read,
       greatest(0, max(step - 1) FILTER (was_read),
                epoch_us(TIMESTAMPTZ '2025-03-01 00:00:00+00') // 3600000000
                    - coalesce(max(hour + 1) FILTER (was_read), min(hour))) AS longest_gap_hours,
       max(logged_at) FILTER (was_read) AS last_read_at,
       (epoch_us(TIMESTAMPTZ '2025-03-01 00:00:00+00') - epoch_us(last_read_at)) // 3600000000 AS age_hours
FROM visits
GROUP BY source
