-- One row per query_id; words: the lower-cased phrase split on Unicode
-- whitespace (a NULL phrase counts as ''), punctuation kept.
phrases AS (
    SELECT query_id, min(query) AS query FROM search_phrases GROUP BY query_id
),
phrase_words AS (
    SELECT query_id, query, regexp_extract_all(lower(coalesce(query, '')), '[^\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS words
    FROM phrases
),
