-- include: products
-- Title and description split on Unicode whitespace, each token
-- lower-cased and stripped of non-letters, empties and stop words dropped.
stop_list AS (
    SELECT coalesce(list(word), []) AS words FROM stop_words WHERE word IS NOT NULL
),
full_texts AS (
    SELECT sku_id, category, raw_title, concat_ws(' ', raw_title, description) AS full_text
    FROM products
),
token_lists AS (
    SELECT sku_id, category, raw_title, full_text,
        regexp_extract_all(full_text, '[^\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS tokens
    FROM full_texts
),
normalized_lists AS (
    SELECT sku_id, category, raw_title, tokens,
        list_filter(list_transform(tokens, lambda t: regexp_replace(lower(t), '[^\p{L}]', '', 'g')), lambda t: t <> '') AS normalized
    FROM token_lists
),
keyworded AS (
    SELECT n.sku_id, n.category, n.raw_title, n.normalized,
        list_filter(n.normalized, lambda t: NOT list_contains(s.words, t)) AS keywords
    FROM normalized_lists n, stop_list s
),
keyword_occurrences AS (
    SELECT category, raw_title, sku_id, unnest(keywords) AS word FROM keyworded
),
