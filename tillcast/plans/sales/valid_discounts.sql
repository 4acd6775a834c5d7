-- Discounts that count, with their name as it is compared.
SELECT *, upper(rtrim(name, ' ')) AS plain_name FROM pos_discounts WHERE amount > 0 AND NOT cancelled
