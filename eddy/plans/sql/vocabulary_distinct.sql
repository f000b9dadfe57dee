-- Distinct case-kept tokens, leading empty tokens kept.
SELECT DISTINCT word
FROM (SELECT unnest(CASE WHEN line <> '' AND regexp_replace(line, '[^A-Za-z0-9_]+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split_regex(regexp_replace(line, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+') END) AS word FROM text_lines)
