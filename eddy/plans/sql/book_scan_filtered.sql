-- Books with negative quantity.
SELECT book_id, title, author, price, qty FROM book_catalog WHERE qty < 0
