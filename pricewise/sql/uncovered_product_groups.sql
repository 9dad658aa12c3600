WITH {_manual_keys}
SELECT pg AS product_group, count(*) AS lines, count(DISTINCT customer) AS customers, min(instore_start) AS first_start
FROM vlines_featured
WHERE pg IS NOT NULL AND pg NOT IN (SELECT pg FROM keys_b)
GROUP BY pg
