WITH {_mechanic_index}
SELECT l.file_id, l.row_no, i.rates
FROM vlines_featured l LEFT JOIN midx i ON i.pg = l.pg AND i.promo_type = l.promo_type AND i.period = l.period
