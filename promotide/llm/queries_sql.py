"""DuckDB reference queries for the corpus jobs that can be expressed in plain SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT DISTINCT id AS item_id, least(len(words), 13) AS width, array_to_string(words[i:i + 12], ' ') AS phrase
    FROM split, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS starts(i)
    WHERE is_item AND len(words) > 0
), onwards AS (
    SELECT doc_id, i,
        list(word) OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM (SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split WHERE NOT is_item)
), document_windows AS (
    SELECT doc_id, i, width, array_to_string(words[1:width], ' ') AS phrase
    FROM onwards, (SELECT DISTINCT width FROM item_windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM document_windows JOIN item_windows USING (width, phrase), unnest(range(i, i + width)) AS places(place)
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits ON id = hits.doc_id
WHERE NOT is_item
"""
