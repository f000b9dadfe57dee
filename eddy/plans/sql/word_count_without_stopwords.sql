-- Lower-cased prose word counts without the side file's (lower-cased) lines.
WITH w AS (SELECT unnest(list_filter(string_split_regex(lower(line), '[^A-Za-z0-9_]+'), lambda x: x <> '')) AS word FROM text_lines WHERE file_name <> 'stopwords.txt')
SELECT word, count(*)::BIGINT AS cnt FROM w
WHERE word NOT IN (SELECT lower(line) FROM text_lines WHERE file_name = 'stopwords.txt')
GROUP BY word
