WITH {_card_shape}
SELECT file_id, sheet_no, header_row, key_last, period_last, key_first, monthly, bwtri, wk FROM loc_all
