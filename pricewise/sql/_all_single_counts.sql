-- Usable single-rate records per card sheet (CTE list): single_counts(file_id, sheet_no, n).
hdr_any_all AS (
  SELECT file_id, sheet_no, min(row_no) AS header_row FROM card_cells
  WHERE contains(lower(cell_text), 'promo group') GROUP BY ALL
),
loc_any_all AS (
  SELECT c.file_id, c.sheet_no, h.header_row,
    min(c.col_no) FILTER (WHERE contains(lower(c.cell_text), 'promo group')) AS key_col,
    min(c.col_no) FILTER (WHERE contains(lower(c.cell_text), 'monthly')) AS m_col,
    min(c.col_no) FILTER (WHERE contains(lower(c.cell_text), 'bw/tri')) AS b_col,
    min(c.col_no) FILTER (WHERE contains(lower(c.cell_text), 'wk')) AS w_col
  FROM card_cells c JOIN hdr_any_all h ON c.file_id = h.file_id AND c.sheet_no = h.sheet_no AND c.row_no = h.header_row
  GROUP BY ALL
),
crows_all AS (
  SELECT c.file_id, c.sheet_no, c.row_no
  FROM card_cells c JOIN loc_any_all l
    ON c.file_id = l.file_id AND c.sheet_no = l.sheet_no AND c.col_no = l.key_col AND c.row_no > l.header_row
  WHERE regexp_replace(c.cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') <> ''
    AND lower(regexp_replace(c.cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) NOT IN ('nan', 'note')
),
rated_all AS (
  SELECT file_id, sheet_no, row_no, col_no,
    CASE WHEN cell_num IS NOT NULL THEN cell_num
         WHEN NOT contains(upper(cell_text), 'BOGO')
         THEN TRY_CAST(nullif(regexp_extract(cell_text, '([0-9]+(?:\.[0-9]+)?)', 1), '') AS DOUBLE) END AS rate
  FROM card_cells
),
single_counts AS (
  SELECT r.file_id, r.sheet_no,
    sum((x.col_no = l.m_col)::INT + 2 * (x.col_no = l.b_col)::INT + (x.col_no = l.w_col)::INT) AS n
  FROM crows_all r
  JOIN rated_all x ON x.file_id = r.file_id AND x.sheet_no = r.sheet_no AND x.row_no = r.row_no
  JOIN loc_any_all l ON l.file_id = r.file_id AND l.sheet_no = r.sheet_no
  WHERE x.rate IS NOT NULL
  GROUP BY ALL
)
