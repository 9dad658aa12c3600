SELECT l.file_id, l.row_no, l.customer, g.rc_group
FROM (SELECT DISTINCT file_id, row_no, customer FROM promo_lines) l
LEFT JOIN (SELECT DISTINCT customer, rc_group FROM customer_groups) g ON g.customer = l.customer
