WITH doc_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_words AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS length
    FROM benchmark
), windows AS (
    SELECT item_id, length,
        unnest([array_to_string(words[start:start + length - 1], ' ') FOR start IN range(1, len(words) - length + 2)]) AS phrase
    FROM item_words WHERE length > 0
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM doc_words
), stretches AS (
    SELECT doc_id, start, list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS words
    FROM placed
), phrases AS (
    SELECT doc_id, start, array_to_string(words[1:length], ' ') AS phrase
    FROM stretches, (SELECT DISTINCT length FROM windows)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + length)) AS place FROM phrases JOIN windows USING (phrase)
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM doc_words LEFT JOIN totals USING (doc_id)
