SELECT file_id, sheet_no,
  CAST(min(row_no) FILTER (WHERE contains(lower(cell_text), 'promo group') AND row_no BETWEEN 1 AND 29 AND col_no BETWEEN 1 AND 29) AS BIGINT) AS windowed,
  CAST(min(row_no) FILTER (WHERE contains(lower(cell_text), 'promo group')) AS BIGINT) AS anywhere
FROM card_cells
GROUP BY ALL
