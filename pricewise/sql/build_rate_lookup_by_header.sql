WITH {_single_records}
SELECT r.pg AS product_group, r.period, r.rate, cq.q AS card_quarter, r.row_no FROM records r, cq
