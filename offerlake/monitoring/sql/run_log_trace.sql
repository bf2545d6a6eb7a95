SELECT execution_id, min(logged_at) AS first_at, max(logged_at) AS last_at, count(*) AS entries,
       count(*) FILTER (message = 'page read') AS pages_read,
       coalesce(sum(found) FILTER (message = 'page read'), 0)::BIGINT AS found,
       coalesce(sum("new") FILTER (message = 'page read'), 0)::BIGINT AS "new",
       count(*) FILTER (severity = 'WARNING') AS warnings, count(*) FILTER (severity = 'ERROR') AS errors,
       count(*) FILTER (message = 'wall suspected') > 0 AS walled,
       count(*) FILTER (message = 'run complete') > 0 AS completed
FROM {{log_entries}}
GROUP BY execution_id
