-- Running lower-cased word count after the whole text table has streamed in.
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(list_filter(string_split_regex(lower(line), '[^A-Za-z0-9_]+'), lambda x: x <> '')) AS word FROM text_lines)
GROUP BY word
