WITH entries AS (
    SELECT *, min(logged_at) FILTER (message = 'run started') OVER (PARTITION BY execution_id) AS started_at
    FROM {{log_entries}}
)
SELECT execution_id, started_at,
       min(logged_at) FILTER (message = 'run complete' AND logged_at >= started_at) AS completed_at,
       CASE WHEN completed_at IS NULL THEN 'unfinished'
            WHEN completed_at <= started_at + INTERVAL 120 SECONDS THEN 'on_time' ELSE 'overdue' END AS state
FROM entries
WHERE started_at IS NOT NULL
GROUP BY execution_id, started_at
