-- Period index of every card sheet (CTE list): idx_all(file_id, sheet_no, pg, period, rates).
{_card_shape}, {_cell_tokens},
krows_all AS (
  SELECT c.file_id, c.sheet_no, c.row_no,
    regexp_replace(c.cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS pg,
    regexp_replace(p.cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS scope, p.cell_num AS scope_num
  FROM card_cells c
  JOIN loc_all l ON c.file_id = l.file_id AND c.sheet_no = l.sheet_no AND c.col_no = l.key_last AND c.row_no > l.header_row
  LEFT JOIN card_cells p ON p.file_id = c.file_id AND p.sheet_no = c.sheet_no AND p.row_no = c.row_no
                        AND p.col_no = l.period_last
  WHERE regexp_replace(c.cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') <> ''
),
all_layout(period, col_no, col_rank) AS (
  VALUES ('Weekly', 36, 0), ('Weekly', 12, 1), ('Weekly', 22, 2), ('Weekly', 24, 3),
         ('Bi-weekly', 10, 0), ('Bi-weekly', 14, 1), ('Tri-weekly', 10, 0), ('Tri-weekly', 14, 1),
         ('Monthly', 8, 0), ('Monthly', 27, 1)
),
idx_all AS (
  SELECT r.file_id, r.sheet_no, r.pg, l.period,
    list(struct_pack(num := t.num, text := t.text) ORDER BY r.row_no, l.col_rank, t.pos) AS rates
  FROM krows_all r
  JOIN cell_token_rows t ON t.file_id = r.file_id AND t.sheet_no = r.sheet_no AND t.row_no = r.row_no
  JOIN all_layout l ON l.col_no = t.col_no
  WHERE r.scope IS NULL OR r.scope = '' OR r.scope_num = 0 OR r.scope = l.period
  GROUP BY ALL
)
