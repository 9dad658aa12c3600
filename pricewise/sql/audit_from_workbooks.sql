SELECT file_id, row_no, period, final_rsp, rate_number, justification FROM ({_period_detail}) d
