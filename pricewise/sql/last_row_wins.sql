WITH {_card_shape}
SELECT file_id, sheet_no, product_group, max(row_no) AS row_no, count(*) AS rows FROM rows_all GROUP BY ALL
