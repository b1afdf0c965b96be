WITH
-- include: keyworded
SELECT category, word, count(*)::BIGINT AS count
FROM keyword_occurrences
WHERE length(word) >= 3
GROUP BY category, word
