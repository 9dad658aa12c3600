SELECT file_id, row_no, card_sheet, quarter_year, period, final_rsp, rate_number, justification
FROM ({_all_quarters_detail}) d
