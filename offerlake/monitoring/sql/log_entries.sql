WITH objects AS (
    SELECT DISTINCT entry_id, CASE WHEN json_valid(line) THEN line::JSON END AS fields FROM collector_logs
)
SELECT entry_id, try_cast(fields ->> 'time' AS TIMESTAMPTZ) AS logged_at, fields ->> 'execution_id' AS execution_id,
       fields ->> 'message' AS message, fields ->> 'severity' AS severity, fields ->> 'source' AS source,
       try_cast(fields ->> 'page' AS BIGINT) AS page, try_cast(fields ->> 'found' AS BIGINT) AS found,
       try_cast(fields ->> 'new' AS BIGINT) AS "new", try_cast(fields ->> 'inserted' AS BIGINT) AS inserted
FROM objects
WHERE execution_id IS NOT NULL AND logged_at IS NOT NULL AND regexp_matches(fields ->> 'time', 'T.*[Z+-]')
