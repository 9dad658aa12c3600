SELECT file_id, row_no, promo_type, promotion_price, daterange_days, period, final_rsp, quarter_year,
       fw_rate_number, rate_card_source, justification
FROM ({_single_detail}) d
