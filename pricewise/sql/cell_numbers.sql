SELECT file_id, sheet_no, row_no, col_no,
  list_filter(list_transform(string_split_regex(cell_text, '[/,]'),
      lambda p: TRY_CAST(nullif(regexp_extract(p, '([0-9]+(?:\.[0-9]+)?)', 1), '') AS DOUBLE)),
    lambda x: x IS NOT NULL) AS numbers
FROM card_cells
