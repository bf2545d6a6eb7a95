WITH visits AS (
    SELECT source, logged_at, message, message IN ('fetch failed', 'wall suspected') AS bad,
           lead(logged_at) OVER (PARTITION BY source ORDER BY logged_at, entry_id) AS next_at,
           row_number() OVER (PARTITION BY source ORDER BY logged_at, entry_id) AS visit_no,
           visit_no - row_number() OVER (PARTITION BY source, bad ORDER BY logged_at, entry_id) AS stretch
    FROM {{log_entries}}
    WHERE source IS NOT NULL AND page = 1
      AND message IN ('page read', 'page empty', 'fetch failed', 'wall suspected')
)
SELECT source, row_number() OVER (PARTITION BY source ORDER BY stretch) AS outage_no,
       min(logged_at) AS started_at, max(logged_at) AS last_bad_at,
       count(*) FILTER (message = 'fetch failed') AS failed, count(*) FILTER (message = 'wall suspected') AS walled,
       arg_max_null(next_at, visit_no) AS recovered_at
FROM visits
WHERE bad
GROUP BY source, stretch
