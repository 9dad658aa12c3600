WITH {_card_shape},
scoped AS (
  SELECT r.file_id, r.sheet_no, r.row_no,
    regexp_replace(p.cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS scope, p.cell_num AS scope_num
  FROM rows_all r JOIN loc_all l USING (file_id, sheet_no)
  LEFT JOIN card_cells p ON p.file_id = r.file_id AND p.sheet_no = r.sheet_no AND p.row_no = r.row_no
                        AND p.col_no = l.period_last
  WHERE l.period_last IS NOT NULL
)
SELECT s.file_id, s.sheet_no, s.row_no, per.period,
  CASE WHEN s.scope IS NULL OR s.scope = '' OR s.scope_num = 0 THEN true ELSE s.scope = per.period END AS feeds
FROM scoped s, (VALUES ('Weekly'), ('Bi-weekly'), ('Tri-weekly'), ('Monthly')) AS per(period)
