WITH {_cell_tokens},
lists AS (
  SELECT file_id, sheet_no, row_no, col_no, list(struct_pack(num := num, text := text) ORDER BY pos) AS tokens
  FROM cell_token_rows GROUP BY ALL
)
SELECT c.file_id, c.sheet_no, c.row_no, c.col_no, coalesce(l.tokens, []) AS tokens
FROM card_cells c LEFT JOIN lists l USING (file_id, sheet_no, row_no, col_no)
