SELECT sheet_name,
  CASE WHEN regexp_matches(sheet_name, 'Q\s*([0-9]).*?([0-9]{4})')
       THEN 'Q' || regexp_extract(sheet_name, 'Q\s*([0-9]).*?([0-9]{4})', 1) || ' '
            || regexp_extract(sheet_name, 'Q\s*([0-9]).*?([0-9]{4})', 2) END AS loose,
  CASE WHEN regexp_matches(sheet_name, '{QUARTER_STRICT}')
       THEN 'Q' || regexp_extract(sheet_name, '{QUARTER_STRICT}', 1) || '_'
            || regexp_extract(sheet_name, '{QUARTER_STRICT}', 2) END AS strict
FROM (SELECT DISTINCT sheet_name FROM card_sheets)
