-- Mechanic index of the default card sheet (CTE list): midx(pg, promo_type, period, rates).
{_card_ctes}, {_valid_lines},
hdr AS (
  SELECT min(row_no) AS header_row FROM cells
  WHERE contains(lower(cell_text), 'promo group') AND row_no BETWEEN 1 AND 29 AND col_no BETWEEN 1 AND 29
),
keycol AS (
  SELECT h.header_row, min(c.col_no) FILTER (WHERE contains(lower(c.cell_text), 'promo group')) AS key_col
  FROM cells c JOIN hdr h ON c.row_no = h.header_row GROUP BY h.header_row
),
krows AS (
  SELECT c.row_no, regexp_replace(c.cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS pg
  FROM cells c JOIN keycol k ON c.col_no = k.key_col AND c.row_no > k.header_row
  WHERE regexp_replace(c.cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') <> ''
),
winners AS (SELECT pg, max(row_no) AS row_no FROM krows GROUP BY pg),
mlayout(promo_type, period, col_no, col_rank) AS (
  VALUES ('PO', 'Weekly', 11, 0), ('PO', 'Weekly', 25, 1), ('PO', 'Weekly', 19, 2), ('PO', 'Weekly', 27, 3),
         ('PO', 'Bi-weekly', 9, 0), ('PO', 'Bi-weekly', 19, 1), ('PO', 'Tri-weekly', 9, 0), ('PO', 'Tri-weekly', 19, 1),
         ('PO', 'Monthly', 7, 0), ('PO', 'Monthly', 19, 1),
         ('LAKSUE', 'Weekly', 17, 0), ('LAKSUE', 'Bi-weekly', 17, 0), ('LAKSUE', 'Tri-weekly', 17, 0), ('LAKSUE', 'Monthly', 17, 0)
),
nums AS (
  SELECT c.row_no, c.col_no, p.pos,
    TRY_CAST(nullif(regexp_extract(p.piece, '([0-9]+(?:\.[0-9]+)?)', 1), '') AS DOUBLE) AS num
  FROM cells c,
  LATERAL (SELECT unnest(string_split_regex(c.cell_text, '[/,]')) AS piece,
                  generate_subscripts(string_split_regex(c.cell_text, '[/,]'), 1) AS pos) p
),
midx AS (
  SELECT w.pg, l.promo_type, l.period, list(n.num ORDER BY l.col_rank, n.pos) AS rates
  FROM winners w JOIN nums n ON n.row_no = w.row_no JOIN mlayout l ON l.col_no = n.col_no
  WHERE n.num IS NOT NULL GROUP BY ALL
)
