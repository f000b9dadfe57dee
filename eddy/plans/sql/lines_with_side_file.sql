-- Every prose line with the side file's lines in file order.
SELECT file_name, line_no, line,
       COALESCE((SELECT list(line ORDER BY line_no) FROM text_lines WHERE file_name = 'stopwords.txt'),
                []::VARCHAR[]) AS side_words
FROM text_lines WHERE file_name <> 'stopwords.txt'
