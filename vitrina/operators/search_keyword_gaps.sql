WITH
-- include: published_categories
-- include: chosen
-- include: keyworded
product_stems AS (
    SELECT DISTINCT category, raw_title, regexp_replace(word, '(?s)^(.{3,}?)(?:ами|ями|ях|ий|ый|ая|ое|ые|ие|ей|ой|ом|ем|ую|юю|ов|ев|ах|ья|ье|ьи|а|я|ы|и|у|ю|о|е|ь)$', '\1') AS stem
    FROM keyword_occurrences WHERE length(word) >= 3
),
product_counts AS (
    SELECT category, stem, count(*) AS products FROM product_stems GROUP BY category, stem
),
sizes AS (
    SELECT category, count(*) AS size FROM products GROUP BY category
),
phrase_tokens AS (
    SELECT c.query_id, c.category, regexp_replace(unnest(c.words), '[^\p{L}]', '', 'g') AS word
    FROM chosen c JOIN all_scores a ON a.query_id = c.query_id AND a.category = c.category AND a.matched
),
searched_stems AS (
    SELECT DISTINCT query_id, category, regexp_replace(word, '(?s)^(.{3,}?)(?:ами|ями|ях|ий|ый|ая|ое|ые|ие|ей|ой|ом|ем|ую|юю|ов|ев|ах|ья|ье|ьи|а|я|ы|и|у|ю|о|е|ь)$', '\1') AS stem
    FROM phrase_tokens, stop_list s WHERE length(word) >= 3 AND NOT list_contains(s.words, word)
),
searched AS (
    SELECT category, stem, count(*) AS phrases FROM searched_stems GROUP BY category, stem
)
SELECT s.category, s.stem, s.phrases, coalesce(p.products, 0) AS products,
    coalesce(p.products, 0) / z.size AS product_share, p.products IS NULL AS missing
FROM searched s
LEFT JOIN product_counts p ON p.category = s.category AND p.stem = s.stem
LEFT JOIN sizes z ON z.category = s.category
