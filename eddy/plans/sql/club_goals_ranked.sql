-- Goals per club from well-formed player lines, ranked.
WITH f AS (SELECT string_split(regexp_replace(line, ' +$', ''), ' ') AS p FROM scorer_lines),
s AS (SELECT p[3] AS club, TRY_CAST(p[5] AS INTEGER) AS goals FROM f
      WHERE len(p) >= 11
        AND list_bool_and([regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL
                           FOR x IN [p[1], p[4], p[5], p[6], p[7], p[8], p[9], p[10], p[11]]])),
t AS (SELECT club, sum(goals) AS goals FROM s GROUP BY club)
SELECT club, goals::BIGINT AS goals, row_number() OVER (ORDER BY goals DESC, club)::INTEGER AS rnk FROM t
