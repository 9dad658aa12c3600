-- Header row, located columns and keyed rows of every card sheet.
hdr_all AS (
  SELECT file_id, sheet_no, min(row_no) AS header_row FROM card_cells
  WHERE contains(lower(cell_text), 'promo group') AND row_no BETWEEN 1 AND 29 AND col_no BETWEEN 1 AND 29
  GROUP BY ALL
),
loc_all AS (
  SELECT file_id, sheet_no, header_row,
    CAST(max(col_no) FILTER (WHERE contains(t, 'promo group') OR t = 'ppg') AS INTEGER) AS key_last,
    CAST(max(col_no) FILTER (WHERE t = 'period') AS INTEGER) AS period_last,
    CAST(min(col_no) FILTER (WHERE contains(t, 'promo group')) AS INTEGER) AS key_first,
    CAST(min(col_no) FILTER (WHERE contains(t, 'monthly')) AS INTEGER) AS monthly,
    CAST(min(col_no) FILTER (WHERE contains(t, 'bw/tri')) AS INTEGER) AS bwtri,
    CAST(min(col_no) FILTER (WHERE contains(t, 'wk')) AS INTEGER) AS wk
  FROM (SELECT c.*, h.header_row,
               lower(regexp_replace(c.cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS t
        FROM card_cells c JOIN hdr_all h USING (file_id, sheet_no) WHERE c.row_no = h.header_row)
  GROUP BY ALL
),
rows_all AS (
  SELECT c.file_id, c.sheet_no, c.row_no,
    regexp_replace(c.cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS product_group
  FROM card_cells c JOIN loc_all l
    ON c.file_id = l.file_id AND c.sheet_no = l.sheet_no AND c.col_no = l.key_first AND c.row_no > l.header_row
  WHERE regexp_replace(c.cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') <> ''
)
