-- Each document's counts of words, symbols and repetition, and whether they fail the fixed quality checks.
WITH
texts AS (
    SELECT
        row_number() OVER (ORDER BY doc_id, text) AS line,
        doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        regexp_extract_all(coalesce(text, ''), '[^\n]*[^\x20\x09-\x0D][^\n]*') AS filled_lines,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
),
placed AS (SELECT line, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
phrases AS (
    SELECT line, place, string_agg(word, ' ') OVER onwards AS phrase
    FROM placed
    WINDOW onwards AS (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY place + 7 <= n_words
),
recurring AS (SELECT line, place FROM phrases QUALIFY count(*) OVER (PARTITION BY line, phrase) > 1),
covered AS (SELECT line, count(DISTINCT place + step) AS n_covered FROM recurring, range(8) steps(step) GROUP BY line)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    n_symbols,
    len(filled_lines) - len(list_distinct(filled_lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (line)
