-- For every word and file: occurrences, and the lines that hold the word.
WITH t AS (SELECT file_name, line_no, unnest(list_filter(string_split_regex(lower(line), '[^A-Za-z0-9_]+'), lambda x: x <> '')) AS word
           FROM text_lines)
SELECT word, file_name, count(*)::BIGINT AS cnt, list_sort(list(DISTINCT line_no)) AS line_nos
FROM t GROUP BY word, file_name
