-- Lower-cased token counts keeping leading empty tokens (trailing ones never count).
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(CASE WHEN line <> '' AND regexp_replace(lower(line), '[^A-Za-z0-9_]+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split_regex(regexp_replace(lower(line), '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+') END) AS word FROM text_lines)
GROUP BY word
