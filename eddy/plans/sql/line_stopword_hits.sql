-- Per prose line: tokens, and tokens that are side-file words.
WITH d AS (SELECT file_name, line_no, list_filter(string_split_regex(lower(line), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS t FROM text_lines WHERE file_name <> 'stopwords.txt'),
s AS (SELECT DISTINCT lower(line) AS w FROM text_lines WHERE file_name = 'stopwords.txt'),
u AS (SELECT file_name, line_no, unnest(t) AS tok FROM d),
h AS (SELECT u.file_name, u.line_no, count(*) AS n_hits FROM u JOIN s ON u.tok = s.w GROUP BY 1, 2)
SELECT d.file_name, d.line_no, len(d.t)::INTEGER AS n_tokens, COALESCE(h.n_hits, 0)::INTEGER AS n_hits
FROM d LEFT JOIN h ON d.file_name = h.file_name AND d.line_no = h.line_no
