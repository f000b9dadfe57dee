-- Player lines that do not parse: fewer than 11 fields or a number field that is not a 32-bit integer.
WITH f AS (SELECT file_name, line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS p FROM scorer_lines)
SELECT file_name, line_no FROM f
WHERE NOT (len(p) >= 11
           AND list_bool_and([COALESCE(regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL, false)
                              FOR x IN [p[1], p[4], p[5], p[6], p[7], p[8], p[9], p[10], p[11]]]))
