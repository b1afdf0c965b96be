SELECT category, pos::INTEGER AS pos, word, regexp_replace(lower(word), '(?s)^(.{3,}?)(?:ами|ями|ях|ий|ый|ая|ое|ые|ие|ей|ой|ом|ем|ую|юю|ов|ев|ах|ья|ье|ьи|а|я|ы|и|у|ю|о|е|ь)$', '\1') AS stem, pos = 1 AS first
FROM (SELECT category, unnest(name_words) AS word, generate_subscripts(name_words, 1) AS pos
      FROM (SELECT category, regexp_extract_all(lower(category), '[^\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS name_words FROM category_words))
