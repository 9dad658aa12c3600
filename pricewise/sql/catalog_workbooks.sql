WITH {_input_files},
ranked AS (SELECT *, row_number() OVER (ORDER BY modified_at DESC, file_id) AS recency FROM input_files)
SELECT f.file_id, f.file_name, coalesce(f.role, 'other') AS role, f.modified_at, f.recency, s.sheet_no, s.sheet_name,
  CASE WHEN regexp_matches(s.sheet_name, 'Q\s*([0-9]).*?([0-9]{4})')
       THEN 'Q' || regexp_extract(s.sheet_name, 'Q\s*([0-9]).*?([0-9]{4})', 1) || ' '
            || regexp_extract(s.sheet_name, 'Q\s*([0-9]).*?([0-9]{4})', 2) END AS quarter_loose,
  CASE WHEN regexp_matches(s.sheet_name, '{QUARTER_STRICT}')
       THEN 'Q' || regexp_extract(s.sheet_name, '{QUARTER_STRICT}', 1) || '_'
            || regexp_extract(s.sheet_name, '{QUARTER_STRICT}', 2) END AS quarter_strict
FROM ranked f JOIN (SELECT DISTINCT file_id, sheet_no, sheet_name FROM card_sheets) s USING (file_id)
