WITH attempts AS (
    SELECT DISTINCT *, epoch_us(started_at) AS started, epoch_us(started_at) + duration_ms * 1000::BIGINT AS ended,
           status IS NULL OR status IN (429, 500, 502, 503, 504) AS transient
    FROM fetch_attempts
), page_ends AS (
    SELECT execution_id, source_index, page + 1 AS page, arg_max(ended, attempt) AS previous_page_ended
    FROM attempts GROUP BY ALL
), checked AS (
    SELECT *, [
               CASE WHEN attempt > 3 THEN 'too_many' END,
               CASE WHEN NOT lag(transient) OVER tries THEN 'needless_retry' END,
               CASE WHEN lead(attempt) OVER tries IS NULL AND transient AND attempt < 3 THEN 'gave_up' END,
               CASE WHEN started - lag(ended) OVER tries NOT BETWEEN 2000000 AND 10000000 THEN 'bad_backoff' END,
               CASE WHEN row_number() OVER tries = 1 AND started - previous_page_ended < 1500000 THEN 'too_soon' END
           ] AS broken
    FROM attempts LEFT JOIN page_ends USING (execution_id, source_index, page)
    WINDOW tries AS (PARTITION BY execution_id, source_index, page ORDER BY attempt)
)
SELECT *
FROM (SELECT execution_id, source_index, page, attempt, unnest(broken) AS rule, started_at FROM checked)
WHERE rule IS NOT NULL
