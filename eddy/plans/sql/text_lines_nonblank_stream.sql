-- Text lines that are not blank (white space other than no-break spaces only).
SELECT file_name, line_no, line FROM text_lines
WHERE NOT regexp_full_match(line, '[\t\n\x0B\f\r \x{85}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')
