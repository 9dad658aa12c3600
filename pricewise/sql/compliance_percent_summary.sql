SELECT customer, brand, period,
  count(*) FILTER (WHERE justification = 'Comply') AS comply,
  count(*) FILTER (WHERE justification = 'NOT Comply') AS not_comply,
  count(*) FILTER (WHERE justification = '⚠ Quarter mismatch') AS quarter_mismatch,
  count(*) FILTER (WHERE justification = 'NO rate card available') AS no_rate_card,
  count(*) FILTER (WHERE justification = 'Missing Final_Rsp') AS missing_price,
  count(*) AS total,
  round_even(count(*) FILTER (WHERE justification = 'Comply') * 1000 / count(*), 0) / 10 AS comply_pct
FROM ({_single_detail}) d
WHERE customer IS NOT NULL AND brand IS NOT NULL
GROUP BY ALL
