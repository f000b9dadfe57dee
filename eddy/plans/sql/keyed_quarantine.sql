-- Socket lines without two fields or with a second field that is not a strict 64-bit integer.
WITH f AS (SELECT arrival_seq, arrival_ts, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM keyed_lines)
SELECT arrival_seq, arrival_ts FROM f
WHERE NOT COALESCE(len(p) >= 2 AND regexp_full_match(p[2], '[+-]?[0-9]+'), false)
