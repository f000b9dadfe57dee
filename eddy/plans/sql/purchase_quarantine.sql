-- Order lines that do not parse: too few fields, a non-integer id or a non-decimal price.
WITH f AS (SELECT file_name, line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS p FROM purchase_lines)
SELECT file_name, line_no FROM f
WHERE NOT (len(p) >= 4
           AND COALESCE(regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL, false)
           AND COALESCE(regexp_full_match(p[4], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                        AND TRY_CAST(p[4] AS DOUBLE) IS NOT NULL, false))
