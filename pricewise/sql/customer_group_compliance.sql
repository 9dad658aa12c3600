SELECT g.rc_group, d.period, count(*) FILTER (WHERE d.justification = 'Comply') AS comply, count(*) AS total,
       count(*) FILTER (WHERE d.justification = 'Comply') / count(*) AS rate
FROM ({_period_detail}) d
LEFT JOIN (SELECT DISTINCT customer, rc_group FROM customer_groups) g ON g.customer = d.customer
GROUP BY ALL
