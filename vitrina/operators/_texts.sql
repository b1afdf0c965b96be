-- include: resolved
merged AS (
    SELECT *, list_concat(coalesce(top_keywords, []::VARCHAR[]),
        list_filter(cluster_keywords, lambda x, i:
            NOT list_contains(coalesce(top_keywords, []::VARCHAR[]), x) AND list_position(cluster_keywords, x) = i)) AS all_keywords
    FROM with_cluster_words
),
candidates AS (
    SELECT *, list_slice(list_filter(all_keywords, lambda w: NOT contains(lower(coalesce(category, '')), lower(w))), 1, 8) AS candidates
    FROM merged
),
texts AS (
    SELECT *,
        list_filter(candidates, lambda w: regexp_matches(w, '(?:ый|ий|ая|ое|ые|ие)$'))[1] AS adjective,
        upper(substr(stripped, 1, 1)) || lower(substr(stripped, 2)) AS base
    FROM (SELECT *, regexp_replace(coalesce(query, ''), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS stripped FROM candidates)
),
