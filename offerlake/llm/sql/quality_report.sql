WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM parts
), windows AS (
    SELECT doc_id, start,
           list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed
), repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (SELECT * FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
         range(5) AS steps(step)
    GROUP BY doc_id
), counts AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
           len([word FOR word IN words IF regexp_matches(word, '\p{L}')]) AS n_letter_words,
           len([word FOR word IN words IF list_contains(string_split(
               'the of and to a in is that it for was with be have der die und den von zu das mit sich des auf ist '
               || 'nicht de la le et les en un du une que est pour dans el y los las se del por con no una para '
               || 'o os e do da em um uma com não', ' '), lower(word))]) AS n_stop_words,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           nullif(len(lines), 0) AS n_lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len([line FOR line IN lines IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦▪]')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) AS n_ellipsis_lines
    FROM parts LEFT JOIN repeated USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 10 THEN 'n_words' END,
        CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 10 * n_words THEN 'mean_word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbol_ratio' END,
        CASE WHEN n_words >= 50 AND 10 * n_letter_words < 8 * n_words THEN 'letter_word_ratio' END,
        CASE WHEN n_words >= 50 AND 50 * n_stop_words < n_words THEN 'stop_word_ratio' END,
        CASE WHEN 5 * n_repeat_words > n_words THEN 'repeat_word_ratio' END,
        CASE WHEN 10 * n_dup_lines > 3 * n_lines THEN 'dup_line_ratio' END,
        CASE WHEN 10 * n_bullet_lines > 9 * n_lines THEN 'bullet_line_ratio' END,
        CASE WHEN 10 * n_ellipsis_lines > 3 * n_lines THEN 'ellipsis_line_ratio' END) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       failed_rules = '' AS kept,
       failed_rules
FROM judged
