-- Books per inclusive id range split; overlapping ranges repeat rows.
SELECT 1 AS split_no, book_id, title, author, price, qty FROM book_catalog WHERE book_id BETWEEN 1 AND 20100
UNION ALL
SELECT 2, book_id, title, author, price, qty FROM book_catalog WHERE book_id BETWEEN 20051 AND 99999999
UNION ALL
SELECT 3, book_id, title, author, price, qty FROM book_catalog WHERE book_id BETWEEN 100000000 AND 9999999999999
