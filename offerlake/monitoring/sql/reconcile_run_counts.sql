WITH logged AS (
    SELECT DISTINCT ON (execution_id) execution_id, coalesce(inserted, 0) AS logged_inserted
    FROM {{log_entries}}
    WHERE message = 'run complete'
    ORDER BY logged_at DESC, entry_id DESC
)
SELECT execution_id, logged_inserted, count(dedupe_key) AS stored_rows,
       CASE WHEN logged_inserted = stored_rows THEN 'match' WHEN logged_inserted > stored_rows THEN 'overcounted'
            WHEN logged_inserted < stored_rows THEN 'undercounted' ELSE 'unlogged' END AS verdict
FROM logged FULL JOIN price_history USING (execution_id)
GROUP BY execution_id, logged_inserted
