-- How much of each document is covered by 100 bytes that also start earlier, with a digest of what remains.
WITH
texts AS (
    SELECT row_number() OVER (ORDER BY doc_id, text) AS line, doc_id, encode(coalesce(text, '')) AS content
    FROM documents
),
starts AS (SELECT *, unnest(range(1, octet_length(content) + 1)) AS place FROM texts),
-- A row without an id offers no whole string, and so takes no part.
strings AS (SELECT line, place, content[place : place + if(doc_id IS NULL, 0, 99)] AS ahead FROM starts),
judged AS (
    SELECT
        line,
        place,
        hex(ahead[1 : 1]) AS octet,
        octet_length(ahead) = 100 AND row_number() OVER (PARTITION BY ahead ORDER BY line, place) > 1 AS recurs
    FROM strings
),
covered AS (SELECT *, bool_or(recurs) OVER (PARTITION BY line ORDER BY place ROWS 99 PRECEDING) AS removed FROM judged),
edged AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY line ORDER BY place) AS opens FROM covered
)
SELECT
    doc_id,
    count(place) AS n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(octet, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN edged USING (line)
GROUP BY line, doc_id
