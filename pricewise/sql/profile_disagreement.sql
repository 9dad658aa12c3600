WITH {_period_index}, {_valid_lines},
m_keycol AS (
  SELECT h.header_row, min(c.col_no) FILTER (WHERE contains(lower(c.cell_text), 'promo group')) AS key_col
  FROM cells c JOIN hdr h ON c.row_no = h.header_row GROUP BY h.header_row
),
m_winners AS (
  SELECT regexp_replace(c.cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS pg, max(c.row_no) AS row_no
  FROM cells c JOIN m_keycol k ON c.col_no = k.key_col AND c.row_no > k.header_row
  WHERE regexp_replace(c.cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') <> ''
  GROUP BY 1
),
mlayout(promo_type, period, col_no, col_rank) AS (
  VALUES ('PO', 'Weekly', 11, 0), ('PO', 'Weekly', 25, 1), ('PO', 'Weekly', 19, 2), ('PO', 'Weekly', 27, 3),
         ('PO', 'Bi-weekly', 9, 0), ('PO', 'Bi-weekly', 19, 1), ('PO', 'Tri-weekly', 9, 0), ('PO', 'Tri-weekly', 19, 1),
         ('PO', 'Monthly', 7, 0), ('PO', 'Monthly', 19, 1),
         ('LAKSUE', 'Weekly', 17, 0), ('LAKSUE', 'Bi-weekly', 17, 0), ('LAKSUE', 'Tri-weekly', 17, 0), ('LAKSUE', 'Monthly', 17, 0)
),
m_nums AS (
  SELECT c.row_no, c.col_no, p.pos,
    TRY_CAST(nullif(regexp_extract(p.piece, '([0-9]+(?:\.[0-9]+)?)', 1), '') AS DOUBLE) AS num
  FROM cells c,
  LATERAL (SELECT unnest(string_split_regex(c.cell_text, '[/,]')) AS piece,
                  generate_subscripts(string_split_regex(c.cell_text, '[/,]'), 1) AS pos) p
),
midx AS (
  SELECT w.pg, l.promo_type, l.period, list(n.num ORDER BY l.col_rank, n.pos) AS rates
  FROM m_winners w JOIN m_nums n ON n.row_no = w.row_no JOIN mlayout l ON l.col_no = n.col_no
  WHERE n.num IS NOT NULL GROUP BY ALL
),
keys_b AS (
  SELECT c.row_no, regexp_replace(c.cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS pg
  FROM cells c JOIN hdr h ON c.col_no = 2 AND c.row_no > h.header_row
  WHERE regexp_replace(c.cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') <> ''
),
didx AS (
  SELECT k.pg, l.period, list(struct_pack(num := t.num, text := t.text) ORDER BY k.row_no, l.col_rank, t.pos) AS rates
  FROM keys_b k JOIN tokens t ON t.row_no = k.row_no JOIN layout l ON l.col_no = t.col_no
  GROUP BY ALL
),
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
  SELECT r.pg, p.period, x.rate
  FROM crows r JOIN rated x ON x.row_no = r.row_no, loc_c l,
       (VALUES ('Monthly', 'm'), ('Bi-weekly', 'b'), ('Tri-weekly', 'b'), ('Weekly', 'w')) AS p(period, which)
  WHERE x.rate IS NOT NULL
    AND x.col_no = CASE p.which WHEN 'm' THEN l.m_col WHEN 'b' THEN l.b_col ELSE l.w_col END
),
rates_c AS (SELECT pg, period, list(rate) AS rates FROM records GROUP BY ALL),
corner AS (
  SELECT string_agg(coalesce(c.cell_text, 'nan'), ' ' ORDER BY g.i) AS txt
  FROM (SELECT range AS i FROM range(0, 225)) g
  LEFT JOIN cells c ON c.row_no = g.i // 15 + 1 AND c.col_no = g.i % 15 + 1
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
),
verdicts AS (
  SELECT l.file_id, l.row_no,
    coalesce(regexp_replace(l.category, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') = 'HOME CARE', false) AS in_cat,
    CASE WHEN a.rates IS NULL THEN 'no_rate' WHEN l.listed IS NULL THEN 'missing'
         WHEN len(list_filter(a.rates, lambda t: t.num IS NOT NULL AND abs(t.num - l.listed) <= 0.5)) > 0 THEN 'comply'
         ELSE 'not_comply' END AS by_period,
    CASE WHEN b.rates IS NULL THEN 'no_rate' WHEN l.description_first IS NULL THEN 'missing'
         WHEN len(list_filter(b.rates, lambda r: abs(r - l.description_first) <= 0.5)) > 0 THEN 'comply'
         ELSE 'not_comply' END AS by_mechanic,
    CASE WHEN c.rates IS NULL THEN 'no_rate' WHEN l.positive_first IS NULL THEN 'missing'
         WHEN l.quarter_us IS NOT NULL AND l.quarter_us <> cq.q THEN 'mismatch'
         WHEN len(list_filter(c.rates, lambda r: abs(r - l.positive_first) <= 0.5)) > 0 THEN 'comply'
         ELSE 'not_comply' END AS single_rate,
    CASE WHEN l.pg IS NULL OR l.pg NOT IN (SELECT pg FROM keys_b) THEN 'no_rate'
         WHEN (CASE WHEN l.listed > 0 THEN l.listed ELSE l.desc_price END) IS NULL THEN 'missing'
         WHEN d.rates IS NULL OR len(d.rates) = 0 THEN 'not_comply'
         WHEN len(list_filter(d.rates, lambda t: t.num = (CASE WHEN l.listed > 0 THEN l.listed ELSE l.desc_price END))) > 0 THEN 'comply'
         ELSE 'not_comply' END AS manual
  FROM vlines_featured l CROSS JOIN cq
  LEFT JOIN idx a ON a.pg = l.pg AND a.period = l.period
  LEFT JOIN midx b ON b.pg = l.pg AND b.promo_type = l.promo_type AND b.period = l.period
  LEFT JOIN rates_c c ON c.pg = l.pg AND c.period = l.period_elapsed
  LEFT JOIN didx d ON d.pg = l.pg AND d.period = l.period
),
shown AS (
  SELECT file_id, row_no,
    CASE WHEN in_cat THEN by_period END AS by_period, CASE WHEN in_cat THEN by_mechanic END AS by_mechanic,
    single_rate, CASE WHEN in_cat THEN manual END AS manual
  FROM verdicts
)
SELECT * FROM shown
WHERE len(list_distinct(list_filter([by_period, by_mechanic, single_rate, manual], lambda x: x IS NOT NULL))) > 1
