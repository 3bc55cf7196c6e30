-- Every stretch of a document's words is compared with every window of the same length.
WITH items AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id,
           regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
),
windows AS (
    SELECT DISTINCT item_id, length, array_to_string(words[first:first + length - 1], ' ') AS wording
    FROM (
        SELECT *, least(len(words), 10) AS length, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS first
        FROM items WHERE len(words) > 0
    )
),
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
stretches AS (
    SELECT row_id, first,
           list(word) OVER (PARTITION BY row_id ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM texts)
),
occurrences AS (
    SELECT row_id, item_id, unnest(range(first, first + length)) AS place
    FROM (
        SELECT row_id, first, length, array_to_string(words[1:length], ' ') AS wording
        FROM stretches, (SELECT DISTINCT length FROM windows)
    ) JOIN windows USING (length, wording)
),
hits AS (
    SELECT row_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM occurrences GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_id)
