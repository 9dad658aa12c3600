WITH {_period_index}, {_valid_lines},
judged AS (
  SELECT l.loaded_at, i.rates, l.listed,
    nullif(array_to_string(list_transform(i.rates, lambda t: coalesce(t.text, regexp_replace(CAST(t.num AS VARCHAR), '\.0$', ''))), '/'), '') AS rate_number,
    coalesce(len(list_filter(i.rates, lambda t: t.num IS NOT NULL AND abs(t.num - l.listed) <= 0.5)) > 0, false) AS matched
  FROM vlines_featured l LEFT JOIN idx i ON i.pg = l.pg AND i.period = l.period
  WHERE regexp_replace(l.category, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') = 'HOME CARE'
)
SELECT CAST(loaded_at AS DATE) AS load_day,
  CASE WHEN rate_number IS NULL THEN 'NO rate card available' WHEN listed IS NULL THEN 'Missing Final_Rsp'
       WHEN matched THEN 'Comply' ELSE 'Not Comply' END AS justification,
  count(*) AS lines
FROM judged GROUP BY ALL
