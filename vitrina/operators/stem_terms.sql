WITH
-- include: phrases
SELECT query_id, pos::INTEGER AS pos, word, regexp_replace(lower(word), '(?s)^(.{3,}?)(?:ами|ями|ях|ий|ый|ая|ое|ые|ие|ей|ой|ом|ем|ую|юю|ов|ев|ах|ья|ье|ьи|а|я|ы|и|у|ю|о|е|ь)$', '\1') AS stem
FROM (SELECT query_id, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM phrase_words)
