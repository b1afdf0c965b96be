-- include: keyworded
category_counts AS (
    SELECT category, word, count(*) AS cnt
    FROM keyword_occurrences
    WHERE length(word) >= 3
    GROUP BY category, word
),
category_ranked AS (
    SELECT category, word, cnt,
        row_number() OVER (PARTITION BY category ORDER BY cnt DESC, word COLLATE "binary" ASC) AS rnk
    FROM category_counts
),
category_top AS (
    SELECT category,
        list(word ORDER BY rnk) AS top_keywords,
        sum(cnt)::BIGINT AS total_keyword_count
    FROM category_ranked
    WHERE rnk <= 10
    GROUP BY category
),
