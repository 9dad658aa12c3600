SELECT file_id, row_no, promo_type, final_rsp, duration_days, period, quarter_year, rate_number, justification
FROM ({_period_detail}) d
