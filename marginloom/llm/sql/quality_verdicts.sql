WITH texts AS (
    SELECT doc_id, regexp_extract_all(ifnull(text, ''), '[^\x20\x09-\x0D]+') AS words,
           regexp_replace(ifnull(text, ''), '[\x20\x09-\x0D]', '', 'g') AS ink,
           [l FOR l IN string_split(ifnull(text, ''), chr(10))
              IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), covered AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (SELECT * FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1)
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeated FROM covered GROUP BY 1
), stops AS (
    -- The commonest function words of English, German, French and Spanish.
    SELECT doc_id, count(*) AS stop_words FROM placed
    WHERE lower(word) IN (SELECT unnest(regexp_extract_all(
        'the of and to a in is that it for was on with as be by are this at from have not
         der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
         de la le et les des en un du une que est pour qui dans par sur pas au avec
         de la que el en y los del se las por un para con no una su al es lo', '\S+')))
    GROUP BY 1
), counted AS (
    SELECT doc_id, len(words) AS n_words, length(ink) AS word_chars,
           len(regexp_extract_all(ink, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           ifnull(repeated, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           concat_ws(',',
               if(n_words < 50, 'n_words', NULL),
               if(2 * n_repeat_words > n_words, 'repeat_word_share', NULL),
               if(n_words = 0 OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words,
                  'mean_word_length', NULL),
               if(10 * n_symbols > n_words, 'symbols_per_word', NULL),
               if(10 * len(regexp_extract_all(ink, '\PL')) > 4 * word_chars,
                  'non_letter_share', NULL),
               if(2 * len(regexp_extract_all(ink, '\p{Lu}')) > word_chars, 'capital_share', NULL),
               if(stop_words IS NULL OR 20 * stop_words < n_words, 'stop_word_share', NULL),
               if(10 * n_dup_lines > 3 * len(lines), 'dup_line_share', NULL),
               if(10 * len([l FOR l IN lines IF regexp_matches(l, '^\s*[-*•‣◦]\s')])
                  > 9 * len(lines), 'bullet_line_share', NULL),
               if(10 * len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[ \t\r]*$')])
                  > 3 * len(lines), 'ellipsis_line_share', NULL)
           ) AS failed_rules
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN stops USING (doc_id)
)
SELECT * EXCLUDE (failed_rules), failed_rules = '' AS kept, failed_rules FROM counted
