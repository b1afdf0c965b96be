WITH
-- include: keyworded
reviews AS (
    SELECT raw_title, category, max(feedbacks) AS feedbacks FROM catalog GROUP BY raw_title, category
),
reviewed AS (
    SELECT k.category, k.keywords, r.feedbacks > median(r.feedbacks) OVER (PARTITION BY k.category) AS popular
    FROM keyworded k JOIN reviews r ON r.category = k.category AND r.raw_title IS NOT DISTINCT FROM k.raw_title
    WHERE r.feedbacks IS NOT NULL
),
shares AS (
    SELECT category, avg(popular::INTEGER) AS share FROM reviewed GROUP BY category
),
words AS (
    SELECT category, popular, unnest(list_distinct(keywords)) AS word FROM reviewed
),
counted AS (
    SELECT category, word, count(*) AS products, count(*) FILTER (popular) AS popular
    FROM words WHERE length(word) >= 3 GROUP BY category, word
)
SELECT c.category, c.word, c.products, c.popular, c.popular / c.products AS popular_share,
    CASE WHEN s.share > 0 THEN c.popular / c.products / s.share END AS lift
FROM counted c JOIN shares s ON s.category = c.category
