-- The loaded book table holds the catalog's rows unchanged.
SELECT book_id, title, author, price, qty FROM book_catalog
