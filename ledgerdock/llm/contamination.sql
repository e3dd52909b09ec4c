WITH doc_words AS (
    SELECT doc_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_words AS (
    SELECT item_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 13) AS size
    FROM benchmark
), item_windows AS (
    SELECT item_id, size,
           unnest([array_to_string(words[place:place + size - 1], ' ')
                   FOR place IN range(1, len(words) - size + 2)]) AS passage
    FROM item_words WHERE size > 0
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM doc_words
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
           ) AS words
    FROM placed
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(place, place + size)) AS place
    FROM (
        SELECT doc_id, place, array_to_string(words[:size], ' ') AS passage
        FROM ahead JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(words)
    ) JOIN item_windows USING (passage)
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list_distinct(list(item_id))) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM doc_words LEFT JOIN totals USING (doc_id)
