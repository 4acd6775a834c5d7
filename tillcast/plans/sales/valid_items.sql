-- Sold lines that count.
SELECT * FROM pos_items WHERE NOT cancelled AND NOT transferred
