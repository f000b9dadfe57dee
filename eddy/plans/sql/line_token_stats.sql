-- Per line: code points, space-trimmed text, tokens, sorted distinct tokens, first and last token.
WITH d AS (SELECT file_name, line_no, line, list_filter(string_split_regex(lower(line), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS t FROM text_lines)
SELECT file_name, line_no, length(line)::INTEGER AS n_chars, trim(line, ' ') AS trimmed,
       len(t)::INTEGER AS n_tokens, list_sort(list_distinct(t)) AS tokens, t[1] AS first_token,
       t[-1] AS last_token
FROM d
