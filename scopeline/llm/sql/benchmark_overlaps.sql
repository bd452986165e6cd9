WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), phrases AS (
    SELECT id AS item_id, width,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM (SELECT *, least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0)
), windows AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - width + 2)) AS first_word,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM worded JOIN (SELECT DISTINCT width FROM phrases) ON width <= len(words) WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + width)) AS word
    FROM windows JOIN phrases USING (phrase)
)
SELECT id AS doc_id, any_value(n_words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM worded WHERE NOT is_item) LEFT JOIN hits ON id = doc_id GROUP BY id
