WITH attempts AS (
    SELECT DISTINCT *, coalesce(status BETWEEN 200 AND 299, false) AS succeeded,
           status IS NULL OR status IN (429, 500, 502, 503, 504) AS transient
    FROM fetch_attempts
)
SELECT execution_id, source_index, page, attempt, source, status,
       if(transient, 'transient', 'permanent') AS failure_class,
       bool_or(succeeded) OVER onwards AS recovered, transient AND count(*) OVER onwards = 1 AS refetch
FROM attempts
WINDOW onwards AS (PARTITION BY execution_id, source_index, page ORDER BY attempt DESC)
QUALIFY NOT succeeded
