-- The first ten orders by file and line.
WITH f AS (SELECT file_name, line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS p FROM purchase_lines),
o AS (SELECT file_name, line_no,
             CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS order_id,
             p[2] AS buyer, p[3] AS book,
             CASE WHEN regexp_full_match(p[4], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(p[4] AS DOUBLE) END AS price,
             len(p) AS n_fields
      FROM f),
orders AS (SELECT file_name, line_no, order_id, buyer, book, price FROM o
           WHERE n_fields >= 4 AND order_id IS NOT NULL AND price IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS pos FROM orders)
SELECT pos::INTEGER AS pos, file_name, line_no, order_id, buyer, book, price FROM r WHERE pos <= 10
