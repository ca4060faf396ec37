WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
sets AS (
    SELECT
        doc_id,
        list_distinct([coalesce(array_to_string(words[i:i + 4], ' '), '') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS own
    FROM split
),
shingles AS (
    SELECT doc_id, len(own) AS size, unnest(own) AS shingle FROM sets
),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles a
    JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, other FROM links
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, class_id, n_links
FROM (SELECT doc_id, min(other) AS class_id FROM reached GROUP BY doc_id) classes
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) counts USING (doc_id)
