WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS line_no
    FROM documents
), sets AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
           list_distinct(regexp_extract_all(lower(line), '[^\x20\x09-\x0D]+')) AS tokens
    FROM lines
), members AS (
    SELECT place, len(tokens) AS size, unnest(tokens) AS token FROM sets
), matches AS (
    SELECT later.place
    FROM members AS later JOIN members AS earlier ON later.token = earlier.token
    WHERE earlier.place < later.place AND 5 * least(later.size, earlier.size) >= 4 * greatest(later.size, earlier.size)
    GROUP BY later.place, earlier.place, later.size, earlier.size
    HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*))
), judged AS (
    SELECT *, place IN (SELECT place FROM matches) AS removed FROM sets
)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), '') END AS text,
       count(*) FILTER (NOT removed AND len(tokens) > 0)::INTEGER AS n_kept_lines,
       count(*) FILTER (removed)::INTEGER AS n_removed_lines
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
