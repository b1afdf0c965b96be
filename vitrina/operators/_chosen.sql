-- include: phrases
-- Every phrase scored against every category (no pruning), in thousandths.
cats AS (
    SELECT category, product_count, top_keywords, regexp_extract_all(lower(category), '[^\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS name_words
    FROM category_source
),
cat_stems AS (
    SELECT category, pos, regexp_replace(lower(word), '(?s)^(.{3,}?)(?:ами|ями|ях|ий|ый|ая|ое|ые|ие|ей|ой|ом|ем|ую|юю|ов|ев|ах|ья|ье|ьи|а|я|ы|и|у|ю|о|е|ь)$', '\1') AS stem
    FROM (SELECT category, unnest(name_words) AS word, generate_subscripts(name_words, 1) AS pos FROM cats)
),
query_stems AS (
    SELECT query_id, regexp_replace(lower(word), '(?s)^(.{3,}?)(?:ами|ями|ях|ий|ый|ая|ое|ые|ие|ей|ой|ом|ем|ую|юю|ов|ев|ах|ья|ье|ьи|а|я|ы|и|у|ю|о|е|ь)$', '\1') AS stem
    FROM (SELECT DISTINCT query_id, unnest(words) AS word FROM phrase_words)
),
pair_hits AS (
    SELECT q.query_id, c.category,
        sum(CASE WHEN c.pos = 1 THEN 1 ELSE 0 END) AS first_hits, count(*) AS pair_hits
    FROM query_stems q JOIN cat_stems c ON q.stem = c.stem
    GROUP BY q.query_id, c.category
),
all_scores AS (
    SELECT p.query_id, c.category,
        10000 * coalesce(h.first_hits, 0) + 3000 * coalesce(h.pair_hits, 0)
            + least(c.product_count, 5000) - 500 * len(c.name_words) AS score_milli,
        h.query_id IS NOT NULL AS matched
    FROM phrase_words p CROSS JOIN cats c
    LEFT JOIN pair_hits h ON h.query_id = p.query_id AND h.category = c.category
),
best_scores AS (
    SELECT query_id, category, score_milli
    FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score_milli DESC, category) AS rn FROM all_scores)
    WHERE rn = 1
),
largest AS (
    SELECT category FROM cats ORDER BY product_count DESC, category LIMIT 1
),
chosen AS (
    SELECT p.query_id, p.query, p.words,
        CASE WHEN b.score_milli > 0 THEN b.category ELSE (SELECT category FROM largest) END AS category,
        b.score_milli / 1000.0 AS best_score,
        CASE WHEN b.score_milli > 0 THEN b.score_milli / 1000.0 END AS score,
        NOT coalesce(b.score_milli > 0, false) AS fallback
    FROM phrase_words p LEFT JOIN best_scores b ON b.query_id = p.query_id
),
chosen_attrs AS (
    SELECT ch.*, c.product_count, c.top_keywords
    FROM chosen ch LEFT JOIN cats c ON c.category = ch.category
),
