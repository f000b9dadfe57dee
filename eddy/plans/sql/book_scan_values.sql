-- Books whose quantity is one of 0..9, tagged with that value as the split.
SELECT qty AS split_no, book_id, title, author, price, qty FROM book_catalog WHERE qty BETWEEN 0 AND 9
