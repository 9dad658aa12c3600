SELECT file_id, row_no, promo_type, price_from_desc, final_rsp, duration_days, period, quarter_year, rate_number, justification
FROM ({_mechanic_detail}) d
