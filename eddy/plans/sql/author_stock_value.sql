-- Stock value per author (exact decimal sum of price x qty), ranked.
WITH g AS (SELECT author, count(*) AS n_books, sum(CAST(price AS DECIMAL(24,6)) * qty)::DOUBLE AS stock_value
           FROM book_catalog GROUP BY author)
SELECT author, n_books::BIGINT AS n_books, stock_value,
       row_number() OVER (ORDER BY stock_value DESC NULLS LAST, author ASC NULLS LAST)::INTEGER AS rnk
FROM g
