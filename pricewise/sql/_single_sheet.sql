-- Name and quarter of the sheet that the single-rate audit uses.
WITH {_single_records}
SELECT s.sheet_name, cq.q AS quarter FROM card_sheets s JOIN card c USING (file_id, sheet_no) CROSS JOIN cq LIMIT 1
