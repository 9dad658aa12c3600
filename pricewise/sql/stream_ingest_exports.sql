WITH {_valid_lines}
SELECT file_id, row_no, product_group, description, listed_price, instore_start, instore_end, loaded_at FROM vlines
