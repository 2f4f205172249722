WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           nullif(regexp_extract(lower(trim(source)),
               '^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)', 1), '') AS host,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(whole, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')]
               AS lines
    FROM documents
), windows AS (
    SELECT doc_id, i, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM texts)
    WINDOW text AS (PARTITION BY doc_id ORDER BY i)
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS repeated
    FROM (SELECT doc_id, unnest(range(i, i + 3)) AS word
          FROM (FROM windows QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1))
    GROUP BY doc_id
), judged AS (
    SELECT doc_id, host, whole, len(words) AS n_words,
           length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           (len(lines) - list_unique(lines))::BIGINT AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words,
           n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
           concat_ws(',',
               if(n_words < 50, 'too_short', NULL),
               if(2 * n_repeat_words > n_words, 'repeated_words', NULL),
               if(4 * n_symbols > n_words, 'symbols', NULL),
               if(2 * n_dup_lines > len(lines), 'duplicate_lines', NULL),
               if(2 * len(regexp_extract_all(whole, '\p{Lu}')) > word_chars, 'capitals', NULL))
               AS failed_rules
    FROM texts LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT host, count(DISTINCT whole) AS n,
           count(DISTINCT whole) FILTER (failed_rules != '') AS bad
    FROM judged WHERE host IS NOT NULL GROUP BY host
), moments AS (
    SELECT *, avg(bad / n) OVER () AS mean, avg(1 / n) OVER () AS noise,
           var_samp(bad / n) OVER () AS variance
    FROM hosts
), rates AS (
    SELECT host, (variance / nullif(mean * (1 - mean), 0) - noise) / nullif(1 - noise, 0) AS rho,
           CASE WHEN rho IS NULL THEN 2 WHEN rho <= 0 THEN 1000
                ELSE least(greatest(1 / rho - 1, 2), 1000) END AS weight,
           (bad + mean * weight) / (n + weight) AS rate
    FROM moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       failed_rules = '' AND coalesce(rate, 0) <= 0.6 AS kept, failed_rules,
       round(rate, 9) AS host_failure_rate
FROM judged LEFT JOIN rates USING (host)
