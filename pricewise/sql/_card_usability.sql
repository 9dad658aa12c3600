-- Usability of every sheet of a rate-card workbook (CTE list): usability.
{_card_shape}, {_all_single_counts},
usability AS (
  SELECT s.file_id, s.sheet_no, s.sheet_name,
    h.header_row IS NOT NULL AS has_header,
    coalesce(l.key_first IS NOT NULL, false) AS has_key,
    CASE WHEN h.header_row IS NOT NULL AND l.key_first IS NOT NULL THEN coalesce(CAST(n.n AS BIGINT), 0) ELSE 0 END AS usable_rates
  FROM (SELECT DISTINCT s.file_id, s.sheet_no, s.sheet_name FROM card_sheets s JOIN workbook_files f USING (file_id)
        WHERE contains(lower(f.file_name), 'fw rate card')) s
  LEFT JOIN hdr_all h USING (file_id, sheet_no)
  LEFT JOIN loc_all l USING (file_id, sheet_no)
  LEFT JOIN single_counts n USING (file_id, sheet_no)
)
