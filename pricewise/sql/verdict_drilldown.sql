SELECT file_id, row_no, customer, brand, justification
FROM ({_period_detail}) d
WHERE justification IN ('Not Comply', 'NO rate card available')
