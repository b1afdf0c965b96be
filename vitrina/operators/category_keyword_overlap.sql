WITH words AS (
    SELECT category, word, min(pos) AS pos
    FROM (SELECT category, unnest(top_keywords) AS word, generate_subscripts(top_keywords, 1) AS pos FROM category_words)
    WHERE category IS NOT NULL AND word IS NOT NULL GROUP BY ALL
), sizes AS (SELECT category, count(*) AS n FROM words GROUP BY category)
SELECT a.category AS category_a, b.category AS category_b, list(a.word ORDER BY a.pos) AS shared,
       count(*) AS shared_count, count(*) / (any_value(x.n) + any_value(y.n) - count(*)) AS overlap
FROM words a JOIN words b ON a.word = b.word AND a.category < b.category
JOIN sizes x ON x.category = a.category JOIN sizes y ON y.category = b.category
GROUP BY a.category, b.category
