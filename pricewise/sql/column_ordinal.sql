SELECT DISTINCT file_id, sheet_no, cell_ref,
  CAST(list_reduce(list_transform(string_split(regexp_extract(cell_ref, '^([A-Z]+)', 1), ''), lambda ch: ascii(ch) - 64),
                   lambda acc, x: acc * 26 + x) AS INTEGER) AS col,
  CAST(regexp_extract(cell_ref, '([0-9]+)$', 1) AS BIGINT) AS row
FROM card_cells
