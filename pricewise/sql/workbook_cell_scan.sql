SELECT c.file_id, c.sheet_no, c.row_no, c.col_no, c.cell_text, c.cell_num
FROM card_cells c JOIN workbook_files f USING (file_id)
WHERE contains(lower(f.file_name), 'fw rate card')
