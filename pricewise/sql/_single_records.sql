-- Single-rate records and card quarter of the default card sheet (CTE list):
-- records(pg, period, rate) with crows(row_no, pg), cq(q).
{_card_ctes}, {_valid_lines},
hdr_any AS (SELECT min(row_no) AS header_row FROM cells WHERE contains(lower(cell_text), 'promo group')),
loc_c AS (
  SELECT h.header_row,
    min(c.col_no) FILTER (WHERE contains(lower(c.cell_text), 'promo group')) AS key_col,
    min(c.col_no) FILTER (WHERE contains(lower(c.cell_text), 'monthly')) AS m_col,
    min(c.col_no) FILTER (WHERE contains(lower(c.cell_text), 'bw/tri')) AS b_col,
    min(c.col_no) FILTER (WHERE contains(lower(c.cell_text), 'wk')) AS w_col
  FROM cells c JOIN hdr_any h ON c.row_no = h.header_row GROUP BY h.header_row
),
crows AS (
  SELECT c.row_no, regexp_replace(c.cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS pg
  FROM cells c JOIN loc_c l ON c.col_no = l.key_col AND c.row_no > l.header_row
  WHERE regexp_replace(c.cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') <> ''
    AND lower(regexp_replace(c.cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) NOT IN ('nan', 'note')
),
rated AS (
  SELECT row_no, col_no,
    CASE WHEN cell_num IS NOT NULL THEN cell_num
         WHEN NOT contains(upper(cell_text), 'BOGO')
         THEN TRY_CAST(nullif(regexp_extract(cell_text, '([0-9]+(?:\.[0-9]+)?)', 1), '') AS DOUBLE) END AS rate
  FROM cells
),
records AS (
  SELECT r.pg, p.period, x.rate, r.row_no
  FROM crows r JOIN rated x ON x.row_no = r.row_no, loc_c l,
       (VALUES ('Monthly', 'm'), ('Bi-weekly', 'b'), ('Tri-weekly', 'b'), ('Weekly', 'w')) AS p(period, which)
  WHERE x.rate IS NOT NULL
    AND x.col_no = CASE p.which WHEN 'm' THEN l.m_col WHEN 'b' THEN l.b_col ELSE l.w_col END
),
corner AS (
  SELECT string_agg(coalesce(c.cell_text, 'nan'), ' ' ORDER BY g.i) AS txt
  FROM (SELECT range AS i FROM range(0, 225)) g
  LEFT JOIN cells c ON c.row_no = g.i // 15 + 1 AND c.col_no = g.i % 15 + 1
  WHERE g.i // 15 < (SELECT max(row_no) FROM cells) AND g.i % 15 < (SELECT max(col_no) FROM cells)
),
cq AS (
  SELECT coalesce(
    CASE WHEN regexp_matches(s.sheet_name, '{QUARTER_STRICT}')
         THEN 'Q' || regexp_extract(s.sheet_name, '{QUARTER_STRICT}', 1) || '_'
              || regexp_extract(s.sheet_name, '{QUARTER_STRICT}', 2) END,
    CASE WHEN regexp_matches(corner.txt, '{QUARTER_STRICT}')
         THEN 'Q' || regexp_extract(corner.txt, '{QUARTER_STRICT}', 1) || '_'
              || regexp_extract(corner.txt, '{QUARTER_STRICT}', 2) END,
    'Q3_2026') AS q
  FROM card JOIN (SELECT DISTINCT file_id, sheet_no, sheet_name FROM card_sheets) s USING (file_id, sheet_no), corner
)
