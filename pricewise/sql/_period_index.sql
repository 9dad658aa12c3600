-- Period index of the default card sheet (CTE list): idx(pg, period, rates).
{_card_ctes},
hdr AS (
  SELECT min(row_no) AS header_row FROM cells
  WHERE contains(lower(cell_text), 'promo group') AND row_no BETWEEN 1 AND 29 AND col_no BETWEEN 1 AND 29
),
loc AS (
  SELECT h.header_row,
    max(CASE WHEN contains(t, 'promo group') OR t = 'ppg' THEN col_no END) AS key_col,
    max(CASE WHEN t = 'period' THEN col_no END) AS period_col
  FROM (SELECT *, lower(regexp_replace(cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS t FROM cells) c
  JOIN hdr h ON c.row_no = h.header_row
  GROUP BY h.header_row
),
card_rows AS (
  SELECT k.row_no, regexp_replace(k.cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS pg,
         regexp_replace(p.cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS scope, p.cell_num AS scope_num
  FROM cells k JOIN loc ON k.col_no = loc.key_col AND k.row_no > loc.header_row
  LEFT JOIN cells p ON p.row_no = k.row_no AND p.col_no = loc.period_col
  WHERE regexp_replace(k.cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') <> ''
),
layout(period, col_no, col_rank) AS (
  VALUES ('Weekly', 36, 0), ('Weekly', 12, 1), ('Weekly', 22, 2), ('Weekly', 24, 3),
         ('Bi-weekly', 10, 0), ('Bi-weekly', 14, 1), ('Tri-weekly', 10, 0), ('Tri-weekly', 14, 1),
         ('Monthly', 8, 0), ('Monthly', 27, 1)
),
pieces AS (
  SELECT c.row_no, c.col_no, c.cell_num, p.piece, p.pos
  FROM cells c,
  LATERAL (SELECT unnest(string_split_regex(c.cell_text, '[/,]')) AS piece,
                  generate_subscripts(string_split_regex(c.cell_text, '[/,]'), 1) AS pos) p
  WHERE c.cell_num IS NULL AND lower(regexp_replace(c.cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) <> 'nan'
),
tokens AS (
  SELECT row_no, col_no, pos,
    CASE WHEN regexp_matches(s, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*%*$')
         THEN CAST(format('{:.1f}', CAST(regexp_extract(s, '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE)) AS DOUBLE) END AS num,
    CASE WHEN NOT regexp_matches(s, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*%*$') THEN upper(s) END AS text
  FROM (SELECT *, regexp_replace(piece, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS s FROM pieces)
  WHERE s <> ''
  UNION ALL
  SELECT row_no, col_no, 1, CAST(format('{:.1f}', cell_num) AS DOUBLE), NULL
  FROM cells WHERE cell_num IS NOT NULL AND NOT isnan(cell_num)
),
idx AS (
  SELECT r.pg, l.period,
         list(struct_pack(num := t.num, text := t.text) ORDER BY r.row_no, l.col_rank, t.pos) AS rates
  FROM card_rows r JOIN tokens t ON t.row_no = r.row_no JOIN layout l ON l.col_no = t.col_no
  WHERE r.scope IS NULL OR r.scope = '' OR r.scope_num = 0 OR r.scope = l.period
  GROUP BY ALL
)
