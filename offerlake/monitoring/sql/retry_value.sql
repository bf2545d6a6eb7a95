SELECT attempt, count(*) AS fetches, count(*) FILTER (status BETWEEN 200 AND 299) AS pages_won,
       sum(duration_ms) / 1000 AS fetch_seconds, pages_won / fetches AS success_rate,
       fetch_seconds / nullif(pages_won, 0) AS seconds_per_page
FROM (SELECT DISTINCT * FROM fetch_attempts)
GROUP BY attempt
