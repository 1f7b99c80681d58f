-- The words of each document that lie in 13 consecutive words of a benchmark item, or in all of a shorter one.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), numbered AS (
    SELECT is_item, id, copy, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n
    FROM (SELECT *, row_number() OVER () AS copy FROM texts)
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY copy ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM numbered
), item_windows AS (
    SELECT coalesce(id::VARCHAR, '') AS item_id, len(run) AS width, array_to_string(run, ' ') AS phrase
    FROM runs WHERE is_item AND (place = 0 OR place + 13 <= n)
), document_windows AS (
    SELECT id, place, width, array_to_string(run[:width], ' ') AS phrase
    FROM runs, (SELECT DISTINCT width FROM item_windows) WHERE NOT is_item
), hits AS (
    SELECT id, item_id, unnest(range(place, place + width)) AS place
    FROM document_windows JOIN item_windows USING (width, phrase)
), totals AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN totals USING (id) WHERE NOT is_item
