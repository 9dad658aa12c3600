SELECT DISTINCT p.file_id, p.row_no, nullif(p.product_group, '') AS product_group,
  nullif(p.description, '') AS description,
  nullif(CASE WHEN list_contains(f.header, 'RSP Promo') THEN p.rsp_promo ELSE p.wprm END, '') AS listed_price
FROM promo_lines p JOIN workbook_files f USING (file_id)
WHERE f.header IS NOT NULL
