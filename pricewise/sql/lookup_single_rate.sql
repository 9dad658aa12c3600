WITH {_single_records}
SELECT l.file_id, l.row_no, r.rate, cq.q AS card_quarter
FROM vlines_featured l CROSS JOIN cq LEFT JOIN records r ON r.pg = l.pg AND r.period = l.period_elapsed
