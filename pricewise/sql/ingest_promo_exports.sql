WITH {_valid_lines}
SELECT file_id, row_no, promo_id, sales_org, category, customer, brand, product_group, instore_start,
       instore_end, description, listed_price, loaded_at
FROM vlines
