-- Each document's words, with A to Z in lower case. `line` tells rows with the same id apart.
SELECT
    row_number() OVER (ORDER BY doc_id, text) AS line,
    doc_id,
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
FROM documents
