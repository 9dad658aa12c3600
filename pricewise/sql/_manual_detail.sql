-- Written-procedure audit of the default card sheet and category.
WITH {_card_ctes}, {_valid_lines},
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
pieces AS (
  SELECT c.row_no, c.col_no, p.piece, p.pos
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
  SELECT row_no, col_no, 1, cell_num, NULL FROM cells WHERE cell_num IS NOT NULL
),
didx AS (
  SELECT k.pg, l.period, list(struct_pack(num := t.num, text := t.text) ORDER BY k.row_no, l.col_rank, t.pos) AS rates
  FROM keys_b k JOIN tokens t ON t.row_no = k.row_no JOIN layout l ON l.col_no = t.col_no
  GROUP BY ALL
),
dlines AS (
  SELECT f.*, CASE WHEN f.listed > 0 THEN f.listed ELSE f.desc_price END AS price
  FROM vlines_featured f, card
  WHERE regexp_replace(f.category, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') = 'HOME CARE'
    AND (card.quarter_loose IS NULL OR f.quarter = card.quarter_loose)
),
djudged AS (
  SELECT l.*, i.rates, l.pg IN (SELECT pg FROM keys_b) AS present,
    nullif(array_to_string(list_transform(i.rates, lambda t: coalesce(t.text, regexp_replace(CAST(t.num AS VARCHAR), '\.0$', ''))), '/'), '') AS rate_number,
    coalesce(len(list_filter(i.rates, lambda t: t.num = l.price)) > 0, false) AS contains_price
  FROM dlines l LEFT JOIN didx i ON i.pg = l.pg AND i.period = l.period
)
SELECT file_id, row_no, customer, brand, promo_type, price AS final_rsp, duration_days, period, quarter AS quarter_year,
  rate_number,
  CASE WHEN pg IS NULL OR NOT present THEN 'NO rate card available'
       WHEN price IS NULL THEN 'Missing Final_Rsp'
       WHEN rates IS NULL OR len(rates) = 0 THEN 'Not Comply'
       WHEN contains_price THEN 'Comply' ELSE 'Not Comply' END AS justification
FROM djudged
