SELECT customer, brand, period,
  CAST(count(*) FILTER (WHERE justification = 'Comply') AS BIGINT) AS comply,
  CAST(count(*) FILTER (WHERE justification = 'Not Comply') AS BIGINT) AS not_comply,
  CAST(count(*) FILTER (WHERE justification = 'NO rate card available') AS BIGINT) AS no_rate_card,
  CAST(count(*) FILTER (WHERE justification = 'Missing Final_Rsp') AS BIGINT) AS missing_price,
  CAST(count(*) AS BIGINT) AS total,
  count(*) FILTER (WHERE justification = 'Comply') / greatest(count(*), 1) AS compliance_rate
FROM ({_period_detail}) d
GROUP BY ALL
ORDER BY total DESC
