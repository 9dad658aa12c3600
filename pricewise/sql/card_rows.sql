WITH {_card_shape}
SELECT file_id, sheet_no, row_no, product_group, lower(product_group) NOT IN ('nan', 'note') AS strict FROM rows_all
