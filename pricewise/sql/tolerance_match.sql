WITH {_period_index}, {_valid_lines}
SELECT l.file_id, l.row_no,
  coalesce(len(list_filter(i.rates, lambda t: t.num IS NOT NULL AND abs(t.num - l.listed) <= 0.5)) > 0, false) AS matched
FROM vlines_featured l LEFT JOIN idx i ON i.pg = l.pg AND i.period = l.period
