-- Column-B keys of the default card sheet and their period tokens (CTE list): keys_b, didx.
{_card_ctes}, {_valid_lines},
hdr AS (
  SELECT min(row_no) AS header_row FROM cells
  WHERE contains(lower(cell_text), 'promo group') AND row_no BETWEEN 1 AND 29 AND col_no BETWEEN 1 AND 29
),
keys_b AS (
  SELECT c.row_no, regexp_replace(c.cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS pg
  FROM cells c JOIN hdr h ON c.col_no = 2 AND c.row_no > h.header_row
  WHERE regexp_replace(c.cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') <> ''
),
layout(period, col_no, col_rank) AS (
  VALUES ('Weekly', 36, 0), ('Weekly', 12, 1), ('Weekly', 22, 2), ('Weekly', 24, 3),
         ('Bi-weekly', 10, 0), ('Bi-weekly', 14, 1), ('Tri-weekly', 10, 0), ('Tri-weekly', 14, 1),
         ('Monthly', 8, 0), ('Monthly', 27, 1)
),
btokens AS (
  SELECT c.row_no, c.col_no, count(*) AS n
  FROM cells c,
  LATERAL (SELECT unnest(string_split_regex(c.cell_text, '[/,]')) AS piece) p
  WHERE c.cell_num IS NULL AND lower(regexp_replace(c.cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) <> 'nan'
    AND regexp_replace(p.piece, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') <> ''
  GROUP BY ALL
  UNION ALL
  SELECT row_no, col_no, 1 FROM cells WHERE cell_num IS NOT NULL
),
token_periods AS (
  SELECT DISTINCT k.pg, l.period FROM keys_b k JOIN btokens t ON t.row_no = k.row_no JOIN layout l ON l.col_no = t.col_no
)
