WITH lines AS (
    SELECT execution_id, dedupe_key,
           dedupe_key IN (SELECT dedupe_key FROM price_history)
               OR rank() OVER (PARTITION BY dedupe_key ORDER BY run_ts, execution_id) > 1 AS known
    FROM (SELECT DISTINCT * FROM staged_offers)
)
SELECT execution_id, count(*) AS staged, count(*) FILTER (known) AS duplicates,
       count(*) FILTER (NOT known) AS inserted, count(DISTINCT dedupe_key) FILTER (NOT known) AS new_keys
FROM lines
GROUP BY ALL
