WITH {_card_usability}
SELECT file_id, sheet_no, has_header, has_key, usable_rates, has_header AND has_key AND usable_rates > 0 AS passed
FROM usability
