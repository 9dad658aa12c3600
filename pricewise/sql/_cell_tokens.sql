-- Number and text tokens of every card cell under the period rules, one row per token.
cell_pieces AS (
  SELECT c.file_id, c.sheet_no, c.row_no, c.col_no, p.piece, p.pos
  FROM card_cells c,
  LATERAL (SELECT unnest(string_split_regex(c.cell_text, '[/,]')) AS piece,
                  generate_subscripts(string_split_regex(c.cell_text, '[/,]'), 1) AS pos) p
  WHERE c.cell_num IS NULL AND lower(regexp_replace(c.cell_text, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) <> 'nan'
),
cell_token_rows AS (
  SELECT file_id, sheet_no, row_no, col_no, pos,
    CASE WHEN regexp_matches(s, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*%*$')
         THEN CAST(format('{:.1f}', CAST(regexp_extract(s, '^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE)) AS DOUBLE) END AS num,
    CASE WHEN NOT regexp_matches(s, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*%*$') THEN upper(s) END AS text
  FROM (SELECT *, regexp_replace(piece, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS s FROM cell_pieces)
  WHERE s <> ''
  UNION ALL
  SELECT file_id, sheet_no, row_no, col_no, 1, CAST(format('{:.1f}', cell_num) AS DOUBLE), NULL
  FROM card_cells WHERE cell_num IS NOT NULL AND NOT isnan(cell_num)
)
