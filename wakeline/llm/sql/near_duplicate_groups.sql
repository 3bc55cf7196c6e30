-- Every two documents that share a shingle are compared in full.
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT row_id,
           string_agg(word, ' ') OVER (PARTITION BY row_id ORDER BY first ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM (SELECT row_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM texts)
    QUALIFY first <= greatest(n_words - 3, 1)
),
sizes AS (SELECT row_id, count(*) AS size FROM shingles GROUP BY row_id),
links AS MATERIALIZED (
    SELECT a, b, shared = size_a.size AND shared = size_b.size AS is_same_set
    FROM (
        SELECT one.row_id AS a, other.row_id AS b, count(*) AS shared
        FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.row_id <> other.row_id
        GROUP BY ALL
    ) JOIN sizes size_a ON size_a.row_id = a JOIN sizes size_b ON size_b.row_id = b
    WHERE 100 * shared >= 85 * (size_a.size + size_b.size - shared)
),
reached AS (
    SELECT row_id AS origin, row_id FROM texts
    UNION
    SELECT origin, b FROM reached JOIN links ON a = row_id
)
SELECT doc_id, coalesce(size, 0) AS n_shingles,
       (SELECT min(other.doc_id) FROM reached JOIN texts other USING (row_id) WHERE origin = own.row_id) AS component_id,
       (SELECT count(*) FROM links WHERE a = own.row_id) AS n_links,
       least(doc_id, (
           SELECT min(other.doc_id) FROM links JOIN texts other ON other.row_id = b WHERE a = own.row_id AND is_same_set
       )) AS class_id
FROM texts own LEFT JOIN sizes USING (row_id)
