SELECT justification, count(*) AS count,
  count(*) / sum(count(*)) OVER () AS share,
  count(*) / max(count(*)) OVER () AS relative
FROM ({_period_detail}) d
GROUP BY justification
ORDER BY count DESC, justification
