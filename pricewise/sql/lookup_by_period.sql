WITH {_period_index}, {_valid_lines}
SELECT l.file_id, l.row_no, i.rates, coalesce(len(i.rates) > 0, false) AS has_rates
FROM vlines_featured l LEFT JOIN idx i ON i.pg = l.pg AND i.period = l.period
