WITH sheets AS (
  SELECT DISTINCT s.file_id, s.sheet_no, s.sheet_name FROM card_sheets s JOIN workbook_files f USING (file_id)
  WHERE contains(lower(f.file_name), 'fw rate card')
),
corner AS (
  SELECT s.file_id, s.sheet_no, string_agg(coalesce(c.cell_text, 'nan'), ' ' ORDER BY g.i) AS txt
  FROM sheets s CROSS JOIN (SELECT range AS i FROM range(0, 225)) g
  LEFT JOIN card_cells c ON c.file_id = s.file_id AND c.sheet_no = s.sheet_no
                        AND c.row_no = g.i // 15 + 1 AND c.col_no = g.i % 15 + 1
  JOIN (SELECT file_id, sheet_no, max(row_no) AS last_row, max(col_no) AS last_col FROM card_cells GROUP BY ALL) u
    ON u.file_id = s.file_id AND u.sheet_no = s.sheet_no AND g.i // 15 < u.last_row AND g.i % 15 < u.last_col
  GROUP BY ALL
),
q AS (
  SELECT s.file_id, s.sheet_no,
    CASE WHEN regexp_matches(s.sheet_name, '{QUARTER_STRICT}')
         THEN 'Q' || regexp_extract(s.sheet_name, '{QUARTER_STRICT}', 1) || '_'
              || regexp_extract(s.sheet_name, '{QUARTER_STRICT}', 2) END AS by_name,
    CASE WHEN regexp_matches(c.txt, '{QUARTER_STRICT}')
         THEN 'Q' || regexp_extract(c.txt, '{QUARTER_STRICT}', 1) || '_'
              || regexp_extract(c.txt, '{QUARTER_STRICT}', 2) END AS by_cells
  FROM sheets s LEFT JOIN corner c USING (file_id, sheet_no)
)
SELECT file_id, sheet_no, coalesce(by_name, by_cells, 'Q3_2026') AS quarter,
  CASE WHEN by_name IS NOT NULL THEN 'name' WHEN by_cells IS NOT NULL THEN 'cells' ELSE 'as_of' END AS source
FROM q
