-- Each document's class under links of 85% Jaccard similarity between sets of four-word shingles.
WITH RECURSIVE
placed AS (
    SELECT line, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM lower_case_documents
),
shingles AS (
    SELECT DISTINCT line, string_agg(word, ' ') OVER onwards AS shingle
    FROM placed
    WINDOW onwards AS (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n_words - 3, 1)
),
sized AS (
    SELECT line, doc_id, count(shingle) AS n_shingles
    FROM lower_case_documents LEFT JOIN shingles USING (line)
    GROUP BY ALL
),
intersections AS (
    SELECT a.line AS one, b.line AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM intersections i JOIN sized a ON a.line = i.one JOIN sized b ON b.line = i.other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM sized
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, (SELECT min(reached) FROM reachable r WHERE r.doc_id = sized.doc_id) AS component_id
FROM sized
