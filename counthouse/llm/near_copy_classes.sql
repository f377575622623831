-- The exact Jaccard similarity of all documents that share a five-word shingle.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest(list_transform(generate_series(1, greatest(len(words) - 4, 1)),
                                 lambda first: array_to_string(words[first:first + 4], ' '))) AS shingle
    FROM split
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING count(*) / (a.size + b.size - count(*)) >= 0.8
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT links.doc_id, reached.other_id FROM links JOIN reached ON reached.doc_id = links.other_id
)
SELECT doc_id, min(other_id) AS class_id,
       (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS links, count(*) AS class_size
FROM reached
GROUP BY doc_id
