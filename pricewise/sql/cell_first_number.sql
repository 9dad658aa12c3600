SELECT file_id, sheet_no, row_no, col_no,
  CASE WHEN cell_num IS NOT NULL THEN cell_num
       WHEN NOT contains(upper(cell_text), 'BOGO')
       THEN TRY_CAST(nullif(regexp_extract(cell_text, '([0-9]+(?:\.[0-9]+)?)', 1), '') AS DOUBLE) END AS rate
FROM card_cells
